-- The opening rows (null seq) and manual changes of usable tournaments, as exact amounts.
SELECT tournament_id, rnd, tabl, seq, changed_at,
       (CASE scoring_mode WHEN 'BAM' THEN bam_h_delta ELSE imp_h_delta END)::DECIMAL(18, 4) AS h,
       (CASE scoring_mode WHEN 'BAM' THEN bam_v_delta ELSE imp_v_delta END)::DECIMAL(18, 4) AS v
FROM {correction_deltas} JOIN {usable_settings} USING (tournament_id)
UNION ALL
SELECT tournament_id, rnd, tabl, NULL, NULL, h_adj::DECIMAL(18, 4), v_adj::DECIMAL(18, 4)
FROM opening_ledger JOIN {usable_settings} USING (tournament_id)
