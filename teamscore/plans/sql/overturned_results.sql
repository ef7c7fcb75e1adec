-- The matches whose margin changes sign between the first and the final entries.
WITH first_events AS (
    SELECT * FROM score_events
    QUALIFY row_number() OVER (PARTITION BY tournament_id, rnd, segment, tabl, board, room ORDER BY seq) = 1
), amended AS (
    SELECT tournament_id, rnd, segment, tabl, count(*) FILTER (a.score IS DISTINCT FROM z.score) AS amended_slots
    FROM first_events a JOIN {latest_events} z USING (tournament_id, rnd, segment, tabl, board, room)
    WHERE segment = 1
    GROUP BY ALL
)
SELECT tournament_id, rnd, tabl,
       coalesce(earlier.board_lead + earlier.shift, 0) AS first_margin,
       coalesce(later.board_lead + later.shift, 0) AS final_margin, amended_slots
FROM amended
LEFT JOIN (WITH scores AS (SELECT * FROM first_events) SELECT * FROM {scored_segments}) earlier
    USING (tournament_id, rnd, segment, tabl)
LEFT JOIN (WITH scores AS {latest_events} SELECT * FROM {scored_segments}) later
    USING (tournament_id, rnd, segment, tabl)
WHERE sign(first_margin) <> sign(final_margin)
