-- The slots where the stored scores and the feed disagree.
WITH listed AS (
    SELECT tournament_id, rnd, segment, tabl, board, room, list(score ORDER BY score) AS entered
    FROM scores SEMI JOIN score_events USING (tournament_id, rnd, tabl)
    WHERE score IS NOT NULL
    GROUP BY ALL
), slots AS (
    SELECT tournament_id, rnd, segment, tabl, board, room, seq,
           score AS feed_score, coalesce(entered, []) AS stored_scores
    FROM listed FULL JOIN {latest_events} USING (tournament_id, rnd, segment, tabl, board, room)
)
SELECT * EXCLUDE (seq),
       CASE WHEN len(stored_scores) = 0 THEN 'not_stored'
            WHEN seq IS NULL THEN 'not_in_feed'
            WHEN feed_score IS NULL THEN 'withdrawn'
            WHEN len(stored_scores) > 1 THEN 'repeated'
            ELSE 'different' END AS finding
FROM slots
WHERE len(stored_scores) > 1 OR stored_scores[1] IS DISTINCT FROM feed_score
