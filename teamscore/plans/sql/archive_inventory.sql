-- Each tournament's status and its rows in each table.
WITH mentions AS (
    SELECT tournament_id, 'score' AS kind, score IS NOT NULL AS marked FROM scores
    UNION ALL SELECT tournament_id, 'match', false FROM team_matches
    UNION ALL SELECT tournament_id, 'settings', boardspersegment IS NULL FROM tournament_settings
    UNION ALL SELECT tournament_id, 'ledger', false FROM opening_ledger
    UNION ALL SELECT tournament_id, 'scale', dimp = 0 FROM tabvp
)
SELECT tournament_id,
       CASE WHEN count(*) FILTER (kind = 'settings') = 0 THEN 'no_settings'
            WHEN count(*) FILTER (kind = 'settings') > 1 THEN 'repeated_settings'
            WHEN bool_or(kind = 'settings' AND marked) THEN 'null_boards'
            WHEN scoring_mode IS NULL THEN 'unknown_mode'
            ELSE 'usable' END AS status,
       n::INT AS boardspersegment, scoring_mode,
       count(*) FILTER (kind = 'score') AS score_rows,
       count(*) FILTER (kind = 'score' AND marked) AS entered_scores,
       count(*) FILTER (kind = 'match') AS match_rows,
       count(*) FILTER (kind = 'settings') AS settings_rows,
       count(*) FILTER (kind = 'ledger') AS ledger_rows,
       count(*) FILTER (kind = 'scale') AS scale_rows,
       count(*) FILTER (kind = 'scale' AND marked) AS draw_rows
FROM mentions LEFT JOIN {usable_settings} USING (tournament_id)
GROUP BY tournament_id, n, scoring_mode
