-- The match keys that other tables mention and team_matches lacks.
WITH mentions AS (
    SELECT tournament_id, rnd, tabl, 'score' AS kind, NULL AS seq FROM scores
    UNION ALL SELECT tournament_id, rnd, tabl, 'event', seq FROM score_events
    UNION ALL SELECT tournament_id, rnd, tabl, 'change', seq FROM match_changes
    UNION ALL SELECT tournament_id, rnd, tabl, 'ledger', NULL FROM opening_ledger
)
SELECT tournament_id, rnd, tabl,
       count(*) FILTER (kind = 'score') AS score_rows,
       count(DISTINCT seq) FILTER (kind = 'event') AS event_count,
       count(DISTINCT seq) FILTER (kind = 'change') AS change_count,
       bool_or(kind = 'ledger') AS in_ledger,
       tournament_id IN (SELECT tournament_id FROM team_matches) AS tournament_known
FROM mentions ANTI JOIN team_matches USING (tournament_id, rnd, tabl)
GROUP BY tournament_id, rnd, tabl
