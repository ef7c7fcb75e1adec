-- The tournaments with events or uploads since their last rescore.
WITH arrivals AS (
    SELECT tournament_id, received_at AS arrived_at, seq, [rnd, tabl] AS fixture, NULL AS upload_id FROM score_events
    UNION ALL
    SELECT tournament_id, uploaded_at, NULL, NULL, upload_id FROM score_uploads
), rescores AS (
    SELECT tournament_id, max(changed_at) AS last_rescore_at FROM match_changes WHERE suppressed = 1 GROUP BY ALL
)
SELECT tournament_id, last_rescore_at, count(DISTINCT seq) AS pending_events,
       count(DISTINCT fixture) AS pending_matches, count(upload_id) AS pending_uploads,
       min(arrived_at) AS waiting_since
FROM arrivals LEFT JOIN rescores USING (tournament_id)
WHERE coalesce(arrived_at > last_rescore_at, true)
GROUP BY ALL
