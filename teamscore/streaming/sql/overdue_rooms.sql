-- The boards whose other room did not follow within 30 minutes.
WITH counted AS (SELECT * FROM score_events WHERE room IN (1, 2) AND score IS NOT NULL AND entered_at IS NOT NULL),
rooms AS (SELECT tournament_id, rnd, segment, tabl, board, room, min(entered_at) AS scored_at FROM counted GROUP BY ALL)
SELECT tournament_id, rnd, segment, tabl, board, room AS overdue_room,
       CASE WHEN other.scored_at IS NULL THEN 'missing' ELSE 'late' END AS status,
       own.scored_at AS first_at, other.scored_at AS second_at
FROM (SELECT * REPLACE (3 - room AS room) FROM rooms) own
LEFT JOIN rooms other USING (tournament_id, rnd, segment, tabl, board, room)
WHERE coalesce(other.scored_at, (SELECT max(entered_at) FROM counted)) > own.scored_at + INTERVAL 30 MINUTE
