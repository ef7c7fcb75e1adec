-- The teams that a round seats more than once, or that are not registered.
SELECT tournament_id, rnd, team_id, count(*) AS seats,
       count(DISTINCT tabl) > 1 AS at_several_tables,
       count(DISTINCT tabl) < count(*) AS meets_itself,
       team_id NOT IN (SELECT team_id FROM teams) AS unregistered
FROM (SELECT tournament_id, rnd, tabl, unnest([home_team_id, visitor_team_id]) AS team_id FROM team_matches)
WHERE team_id IS NOT NULL
GROUP BY tournament_id, rnd, team_id
HAVING count(*) > 1 OR team_id NOT IN (SELECT team_id FROM teams)
