-- Every paper line, an applied one with the scores that it replaces.
SELECT lines.* EXCLUDE (raw_line), CASE WHEN status = 'applied' THEN coalesce(held, []) END AS previous_scores, raw_line
FROM {paper_lines} lines
LEFT JOIN (
    SELECT tournament_id, rnd, segment, tabl, board, room, list(score ORDER BY score) AS held
    FROM {merge_score_events}
    WHERE score IS NOT NULL
    GROUP BY ALL
) USING (tournament_id, rnd, segment, tabl, board, room)
