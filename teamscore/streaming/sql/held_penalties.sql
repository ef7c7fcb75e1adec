-- Every match's manual amounts under both modes, and under its own once its tournament is usable.
WITH amounts AS (
    SELECT tournament_id, rnd, tabl, seq, bam_h_delta AS bam_h_adj, bam_v_delta AS bam_v_adj,
           imp_h_delta AS imp_h_adj, imp_v_delta AS imp_v_adj
    FROM {correction_deltas}
    UNION ALL
    SELECT tournament_id, rnd, tabl, NULL, h_adj, v_adj, h_adj, v_adj FROM opening_ledger
), totals AS (
    SELECT tournament_id, rnd, tabl, count(seq) AS manual_changes,
           CASE WHEN count(COLUMNS('_adj$')) = count(*) THEN sum(COLUMNS('_adj$')::DECIMAL(18, 4))::DOUBLE END
    FROM amounts
    GROUP BY tournament_id, rnd, tabl
)
SELECT tournament_id, rnd, tabl, CASE WHEN scoring_mode IS NULL THEN 'held' ELSE 'released' END AS status,
       manual_changes, bam_h_adj, bam_v_adj, imp_h_adj, imp_v_adj,
       CASE scoring_mode WHEN 'BAM' THEN bam_h_adj WHEN 'IMP' THEN imp_h_adj END AS h_adj,
       CASE scoring_mode WHEN 'BAM' THEN bam_v_adj WHEN 'IMP' THEN imp_v_adj END AS v_adj
FROM totals LEFT JOIN {usable_settings} USING (tournament_id)
