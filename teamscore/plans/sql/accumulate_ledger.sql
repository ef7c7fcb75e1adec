-- The ledger after all manual changes.
SELECT tournament_id, rnd, tabl,
       CASE WHEN count(h) = count(*) THEN sum(h)::DOUBLE END AS h_adj,
       CASE WHEN count(v) = count(*) THEN sum(v)::DOUBLE END AS v_adj,
       count(seq) AS manual_changes
FROM {ledger_amounts}
GROUP BY tournament_id, rnd, tabl
