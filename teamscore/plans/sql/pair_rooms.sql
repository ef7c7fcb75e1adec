-- The complete boards with one score in each room.
SELECT tournament_id, rnd, segment, tabl, board, open_score, closed_score,
       open_score::BIGINT - closed_score AS difference
FROM {complete_boards}
NATURAL JOIN (SELECT tournament_id, rnd, segment, tabl, board, score AS open_score FROM scores WHERE room = 1)
NATURAL JOIN (SELECT tournament_id, rnd, segment, tabl, board, score AS closed_score FROM scores WHERE room = 2)
WHERE open_score IS NOT NULL AND closed_score IS NOT NULL
