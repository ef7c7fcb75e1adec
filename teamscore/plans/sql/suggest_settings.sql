-- The likely rules of each rejected tournament.
WITH stated AS (
    SELECT tournament_id,
           CASE count(DISTINCT boardspersegment) WHEN 1 THEN any_value(boardspersegment) END AS stated_length,
           CASE count(DISTINCT tidy) WHEN 1 THEN any_value(tidy) END AS stated_mode
    FROM (
        SELECT *, nullif(regexp_extract(upper(scoring_mode), '^ *(BAM|IMP) *$', 1), '') AS tidy FROM tournament_settings
    )
    GROUP BY tournament_id
), played AS (
    SELECT tournament_id, played_length
    FROM (
        SELECT tournament_id, count(DISTINCT board)::INT AS played_length
        FROM scores GROUP BY tournament_id, rnd, segment, tabl
    )
    GROUP BY tournament_id, played_length
    QUALIFY row_number() OVER (PARTITION BY tournament_id ORDER BY count(*) DESC, played_length DESC) = 1
), evidence AS (
    SELECT tournament_id, status, stated_length, played_length, stated_mode,
           count(*) FILTER (total = coalesce(stated_length, played_length)) AS like_bam,
           count(*) FILTER (total = 0 AND corrh <> 0 AND coalesce(stated_length, played_length, 1) <> 0) AS like_imp
    FROM {archive_inventory}
    LEFT JOIN stated USING (tournament_id)
    LEFT JOIN played USING (tournament_id)
    LEFT JOIN (SELECT *, (corrh + corrv)::DECIMAL(18, 4) AS total FROM team_matches) USING (tournament_id)
    WHERE status <> 'usable' AND settings_rows + match_rows + score_rows > 0
    GROUP BY tournament_id, status, stated_length, played_length, stated_mode
)
SELECT tournament_id, status AS reason, coalesce(stated_length, played_length) AS boardspersegment,
       CASE WHEN stated_length IS NOT NULL THEN 'settings' WHEN played_length IS NOT NULL THEN 'scores' END
           AS length_from,
       coalesce(stated_mode, CASE WHEN like_bam > like_imp THEN 'BAM' WHEN like_bam < like_imp THEN 'IMP' END)
           AS scoring_mode,
       CASE WHEN stated_mode IS NOT NULL THEN 'settings' WHEN like_bam <> like_imp THEN 'corrections' END AS mode_from
FROM evidence
