-- Every rescored match, when pending tournaments rest on all sources and other recently fed matches on the feed.
WITH listed AS {pending_with_sheets}, ledger AS {accumulate_ledger}, touched AS (
    FROM score_events WHERE received_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00'
), shared AS (
    FROM {consolidate_scores} SEMI JOIN listed USING (tournament_id)
    UNION ALL BY NAME
    SELECT *, if(origin = 'kept', 'stored', 'feed') AS source
    FROM {merge_score_events} ANTI JOIN listed USING (tournament_id) SEMI JOIN touched USING (tournament_id, rnd, tabl)
    UNION ALL BY NAME
    SELECT *, 'stored' AS source
    FROM scores ANTI JOIN listed USING (tournament_id) ANTI JOIN touched USING (tournament_id, rnd, tabl)
), slots AS (
    SELECT DISTINCT tournament_id, rnd, segment, tabl, board, room, source FROM shared
)
SELECT tournament_id, rnd, tabl, count(*) FILTER (source = 'paper') AS paper_slots,
       count(*) FILTER (source = 'feed') AS feed_slots, count(*) FILTER (source = 'stored') AS stored_slots,
       vph, vpv, corrh, corrv
FROM (WITH scores AS (FROM shared) FROM {rescored_matches}) LEFT JOIN slots USING (tournament_id, rnd, tabl)
GROUP BY ALL
