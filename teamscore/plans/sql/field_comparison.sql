-- Each paired score against every other one on its deal.
WITH rooms AS (
    SELECT tournament_id, rnd, segment, tabl, board,
           unnest([1, 2]) AS room, unnest([open_score, closed_score])::BIGINT AS score
    FROM {pair_rooms}
)
SELECT tournament_id, rnd, segment, own.tabl, board, own.room, own.score::INT AS score,
       count(*) AS field_size,
       count(*) FILTER (own.score - other.score > 10) AS beaten,
       count(*) FILTER (abs(own.score - other.score) <= 10) AS tied,
       (2 * beaten + tied) / (2 * field_size) AS share,
       count(*) >= 3 AND bool_and(sign(own.score) * sign(other.score) = -1)
           AND bool_or(abs(own.score) = abs(other.score)) AS suspect_sign
FROM rooms own JOIN rooms other USING (tournament_id, rnd, segment, board)
WHERE own.tabl <> other.tabl OR own.room <> other.room
GROUP BY tournament_id, rnd, segment, own.tabl, board, own.room, own.score
