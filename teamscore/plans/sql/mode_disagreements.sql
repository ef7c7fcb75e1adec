-- The matches that score differently in the two modes.
WITH small AS (
    SELECT tournament_id, rnd, segment, tabl,
           count(*) FILTER (difference BETWEEN 1 AND 9) AS ahead,
           count(*) FILTER (difference BETWEEN -9 AND -1) AS behind
    FROM {pair_rooms}
    GROUP BY ALL
)
SELECT tournament_id, rnd, tabl,
       3 * n / 2 + board_lead + shift AS imp_h, 3 * n / 2 - board_lead - shift AS imp_v,
       paired_boards + n / 2 + board_lead + ahead - behind + shift AS bam_h,
       paired_boards + n / 2 - board_lead - ahead + behind - shift AS bam_v,
       n - paired_boards AS missing_boards, ahead + behind AS small_differences
FROM {scored_segments} JOIN small USING (tournament_id, rnd, segment, tabl)
WHERE segment = 1 AND (imp_h <> bam_h OR imp_v <> bam_v)
