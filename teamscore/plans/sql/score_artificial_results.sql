-- The results of matches with awarded boards: those boards are scored as flat, and the awards replace the ties.
WITH consolidated AS {consolidate_scores}, ledger AS {accumulate_ledger}, awarded AS (
    SELECT tournament_id, rnd, segment, tabl, board,
           max(award) FILTER (room = 1) AS home, max(award) FILTER (room = 2) AS visitors
    FROM {paper_lines} JOIN {usable_settings} USING (tournament_id)
    WHERE status = 'applied' AND award IS NOT NULL AND room IN (1, 2) AND (scoring_mode = 'BAM' OR segment = 1)
    GROUP BY ALL
), flattened AS (
    FROM consolidated ANTI JOIN awarded USING (tournament_id, rnd, segment, tabl, board)
    UNION ALL BY NAME
    SELECT tournament_id, rnd, segment, tabl, board, unnest([1, 2]) AS room, 0 AS score FROM awarded
), awards AS (
    SELECT tournament_id, rnd, tabl, count(*) AS awarded_boards,
           sum(coalesce(home, 100 - visitors)) / 50 AS h_award, sum(coalesce(visitors, 100 - home)) / 50 AS v_award
    FROM awarded
    GROUP BY ALL
)
SELECT tournament_id, rnd, tabl, scoring_mode, awarded_boards, h_award, v_award,
       (h_vp - awarded_boards + h_award)::DECIMAL(18, 4)::DOUBLE AS h_vp,
       (v_vp - awarded_boards + v_award)::DECIMAL(18, 4)::DOUBLE AS v_vp
FROM (WITH scores AS (FROM flattened) FROM {final_results}) JOIN awards USING (tournament_id, rnd, tabl)
