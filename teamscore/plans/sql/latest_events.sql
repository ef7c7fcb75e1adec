-- The highest-seq event of each slot.
SELECT tournament_id, rnd, segment, tabl, board, room, score, mecz, seq
FROM score_events
QUALIFY row_number() OVER (PARTITION BY tournament_id, rnd, segment, tabl, board, room ORDER BY seq DESC) = 1
