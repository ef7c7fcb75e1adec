-- The ledger of a match after each of its manual changes.
SELECT seq, tournament_id, rnd, tabl, (count(seq) OVER so_far)::INT AS edit_no, changed_at,
       h::DOUBLE AS h_delta, v::DOUBLE AS v_delta,
       CASE WHEN count(h) OVER so_far = count(*) OVER so_far THEN (sum(h) OVER so_far)::DOUBLE END AS h_adj,
       CASE WHEN count(v) OVER so_far = count(*) OVER so_far THEN (sum(v) OVER so_far)::DOUBLE END AS v_adj
FROM {ledger_amounts}
WINDOW so_far AS (PARTITION BY tournament_id, rnd, tabl ORDER BY seq NULLS FIRST)
QUALIFY seq IS NOT NULL
