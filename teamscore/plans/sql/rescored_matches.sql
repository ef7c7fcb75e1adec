-- The new values of the matches of usable tournaments, given a relation named ledger.
SELECT tournament_id, rnd, tabl, scoring_mode,
       CASE WHEN scoring_mode = 'IMP' AND played THEN 3 * n / 2 ELSE vph END AS vph,
       CASE WHEN scoring_mode = 'IMP' AND played THEN 3 * n / 2 ELSE vpv END AS vpv,
       (coalesce(h_total, 0) + coalesce(h_adj, 0))::DECIMAL(18, 4)::DOUBLE AS corrh,
       (coalesce(v_total, 0) + coalesce(v_adj, 0))::DECIMAL(18, 4)::DOUBLE AS corrv,
       coalesce(h_total, 0) AS h_total, coalesce(v_total, 0) AS v_total,
       coalesce(h_adj, 0) AS h_manual, coalesce(v_adj, 0) AS v_manual
FROM team_matches
JOIN {usable_settings} USING (tournament_id)
LEFT JOIN (SELECT DISTINCT tournament_id, rnd, tabl, true AS played FROM {complete_boards})
    USING (tournament_id, rnd, tabl)
LEFT JOIN (SELECT tournament_id, rnd, tabl, h_total, v_total FROM {segment_adjustments} WHERE segment = 1)
    USING (tournament_id, rnd, tabl)
LEFT JOIN ledger USING (tournament_id, rnd, tabl)
