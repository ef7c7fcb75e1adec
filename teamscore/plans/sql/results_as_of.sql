-- The results from the rows received by a moment, beside those from all rows.
WITH events_then AS (SELECT * FROM score_events WHERE received_at <= TIMESTAMPTZ '2025-06-12 19:20:00+00'),
changes_then AS (SELECT * FROM match_changes WHERE received_at <= TIMESTAMPTZ '2025-06-12 19:20:00+00')
SELECT tournament_id, rnd, tabl,
       earlier.paired_boards AS boards_then, earlier.h_vp AS h_vp_then, earlier.v_vp AS v_vp_then,
       later.paired_boards AS boards_now, later.h_vp AS h_vp_now, later.v_vp AS v_vp_now
FROM (
    WITH score_events AS (SELECT * FROM events_then), match_changes AS (SELECT * FROM changes_then)
    SELECT * FROM {feed_results}
) earlier
JOIN {feed_results} later USING (tournament_id, rnd, tabl)
SEMI JOIN events_then USING (tournament_id, rnd, tabl)
