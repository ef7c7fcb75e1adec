-- The corrections of the edited matches under the opening ledger and under the full one.
SELECT tournament_id, rnd, tabl, later.h_total, later.v_total,
       earlier.corrh AS previous_corrh, earlier.corrv AS previous_corrv, later.corrh, later.corrv
FROM (WITH ledger AS (SELECT * FROM opening_ledger) SELECT * FROM {rescored_matches}) earlier
JOIN (WITH ledger AS {accumulate_ledger} SELECT * FROM {rescored_matches}) later USING (tournament_id, rnd, tabl)
SEMI JOIN {correction_deltas} USING (tournament_id, rnd, tabl)
