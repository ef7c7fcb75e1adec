-- Each segment's computed correction.
SELECT tournament_id, rnd, segment, tabl, scoring_mode, paired_boards,
       CASE scoring_mode WHEN 'IMP' THEN board_lead + shift ELSE n / 2 + shift + taken_back END AS h_total,
       CASE scoring_mode WHEN 'IMP' THEN -board_lead - shift ELSE n / 2 - shift - taken_back END AS v_total
FROM {scored_segments}
