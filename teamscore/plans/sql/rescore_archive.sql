-- Every match as published: rescored with the full ledger, or rejected and left alone.
WITH ledger AS {accumulate_ledger}
SELECT tournament_id, rnd, tabl, 'rescored' AS status, scoring_mode, vph, vpv, corrh, corrv
FROM {rescored_matches}
UNION ALL
SELECT tournament_id, rnd, tabl, 'rejected', NULL, vph, vpv, corrh, corrv
FROM team_matches ANTI JOIN {usable_settings} USING (tournament_id)
