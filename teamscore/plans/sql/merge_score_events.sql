-- The scores with the feed upserted.
SELECT *, 'updated' AS origin
FROM {latest_events} SEMI JOIN scores USING (tournament_id, rnd, segment, tabl, board, room)
UNION ALL
SELECT *, 'inserted'
FROM {latest_events} ANTI JOIN scores USING (tournament_id, rnd, segment, tabl, board, room)
UNION ALL
SELECT tournament_id, rnd, segment, tabl, board, room, score, mecz, NULL, 'kept'
FROM scores ANTI JOIN score_events USING (tournament_id, rnd, segment, tabl, board, room)
