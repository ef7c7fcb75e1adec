-- The rows of each slot from the most trusted source that has any.
WITH offered AS (
    SELECT tournament_id, rnd, segment, tabl, board, room, score, mecz, 'paper' AS source, 1 AS precedence
    FROM {paper_lines}
    WHERE status = 'applied'
    UNION ALL
    SELECT tournament_id, rnd, segment, tabl, board, room, score, mecz, 'feed', 2 FROM {latest_events}
    UNION ALL
    SELECT tournament_id, rnd, segment, tabl, board, room, score, mecz, 'stored', 3 FROM scores
)
SELECT * EXCLUDE (precedence) FROM offered
QUALIFY precedence = min(precedence) OVER (PARTITION BY tournament_id, rnd, segment, tabl, board, room)
