-- The values of each match in the feed, from its latest scores and the opening ledger.
WITH scores AS {latest_events}, ledger AS (SELECT * FROM opening_ledger)
SELECT tournament_id, rnd, tabl, vph, vpv, corrh, corrv, last_seq
FROM {rescored_matches}
JOIN (SELECT tournament_id, rnd, tabl, max(seq) AS last_seq FROM score_events GROUP BY ALL)
    USING (tournament_id, rnd, tabl)
