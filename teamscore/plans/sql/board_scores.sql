-- Each paired board's part in the correction of its match.
SELECT tournament_id, rnd, segment, tabl, board, scoring_mode, open_score, closed_score,
       points::DOUBLE AS h_bam, (-points)::DOUBLE AS v_bam
FROM (
    SELECT *, CASE scoring_mode WHEN 'IMP' THEN outcome ELSE taken_back END AS points
    FROM {board_tallies} JOIN {usable_settings} USING (tournament_id)
)
