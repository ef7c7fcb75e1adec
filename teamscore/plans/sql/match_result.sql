-- The final victory points under the full ledger.
WITH ledger AS {accumulate_ledger}
SELECT tournament_id, rnd, tabl, scoring_mode, paired_boards, h_vp, v_vp FROM {final_results}
