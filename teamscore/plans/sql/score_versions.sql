-- Each run of equal scores in a slot.
WITH marked AS (
    SELECT *, row_number() OVER slot AS turn,
           count(*) OVER (PARTITION BY tournament_id, rnd, segment, tabl, board, room) AS turns,
           score IS DISTINCT FROM lag(score) OVER slot AS differs
    FROM (SELECT DISTINCT * FROM score_events)
    WINDOW slot AS (PARTITION BY tournament_id, rnd, segment, tabl, board, room ORDER BY seq)
)
SELECT tournament_id, rnd, segment, tabl, board, room, (row_number() OVER slot)::INT AS version, score,
       seq AS from_seq, lead(seq) OVER slot AS to_seq, entered_at,
       coalesce(lead(turn) OVER slot, turns + 1) - turn AS event_count
FROM marked
WHERE turn = 1 OR differs
WINDOW slot AS (PARTITION BY tournament_id, rnd, segment, tabl, board, room ORDER BY seq)
