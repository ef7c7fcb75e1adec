-- The boards with exactly two entered scores.
SELECT tournament_id, rnd, segment, tabl, board
FROM scores
GROUP BY ALL
HAVING count(score) = 2
