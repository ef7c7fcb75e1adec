-- A full rescore of the merged scores, for the matches with a recent event.
WITH ledger AS (SELECT * FROM opening_ledger), merged AS {merge_score_events}
SELECT tournament_id, rnd, tabl, later.vph, later.vpv, later.corrh, later.corrv,
       later.vph IS DISTINCT FROM earlier.vph OR later.vpv IS DISTINCT FROM earlier.vpv
           OR later.corrh <> earlier.corrh OR later.corrv <> earlier.corrv AS changed
FROM {rescored_matches} earlier
JOIN (WITH scores AS (SELECT * FROM merged) SELECT * FROM {rescored_matches}) later
    USING (tournament_id, rnd, tabl)
SEMI JOIN (SELECT * FROM score_events WHERE received_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00')
    USING (tournament_id, rnd, tabl)
