-- The final result of each match with a score event or a manual change.
SELECT tournament_id, rnd, tabl, paired_boards, h_vp, v_vp, h_manual, v_manual
FROM {feed_results}
SEMI JOIN (
    SELECT tournament_id, rnd, tabl FROM score_events UNION SELECT tournament_id, rnd, tabl FROM {correction_deltas}
) USING (tournament_id, rnd, tabl)
