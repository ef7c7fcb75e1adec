-- Score entry per tournament and quarter hour.
SELECT tournament_id, to_timestamp(floor(epoch(entered_at) / 900) * 900) AS window_start,
       count(*) AS event_count, count(DISTINCT (rnd, tabl)) AS active_matches,
       count(*) FILTER (score IS NULL) AS withdrawals,
       count(*) FILTER (received_at > entered_at + INTERVAL 10 MINUTE) AS delayed_events
FROM (SELECT DISTINCT * FROM score_events WHERE entered_at IS NOT NULL)
GROUP BY ALL
