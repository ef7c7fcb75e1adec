-- The boards that do not pair, and whether they would without equal copies.
WITH single_rows AS (SELECT DISTINCT tournament_id, rnd, segment, tabl, board, room, score FROM scores),
mended AS (WITH scores AS (SELECT * FROM single_rows) SELECT * FROM {pair_rooms})
SELECT tournament_id, rnd, segment, tabl, board, count(*) AS score_rows, count(score) AS entered,
       CASE WHEN count(score) = 0 THEN 'not_entered'
            WHEN count(score) = 1 THEN 'one_score'
            WHEN count(score) >= 3 THEN 'too_many'
            WHEN count(score) FILTER (room NOT IN (1, 2)) > 0 THEN 'unknown_room'
            ELSE 'same_room' END AS reason,
       count(difference) > 0 AS repairable
FROM scores
ANTI JOIN {pair_rooms} USING (tournament_id, rnd, segment, tabl, board)
LEFT JOIN mended USING (tournament_id, rnd, segment, tabl, board)
GROUP BY tournament_id, rnd, segment, tabl, board
