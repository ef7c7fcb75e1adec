-- The standings from the feed's latest scores and the opening ledger.
WITH scores AS {latest_events}, ledger AS (SELECT * FROM opening_ledger)
SELECT tournament_id, team_id, count(*) AS appearances, sum(points)::DOUBLE AS total_vp,
       (rank() OVER (PARTITION BY tournament_id ORDER BY sum(points) DESC))::INT AS place
FROM {appearances}
WHERE paired_boards > 0
GROUP BY tournament_id, team_id
