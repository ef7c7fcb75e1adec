-- Each team's pool, from all the lower-numbered teams that reach it.
WITH RECURSIVE links AS (
    SELECT home_team_id AS a, visitor_team_id AS b FROM team_matches
    UNION SELECT visitor_team_id, home_team_id FROM team_matches
), reached (team_id, origin) AS (
    SELECT team_id, team_id FROM (SELECT team_id FROM teams UNION SELECT a FROM links WHERE a IS NOT NULL)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = team_id WHERE origin < b
)
SELECT team_id, min(origin) AS pool_id, count(*) OVER (PARTITION BY min(origin)) AS pool_size
FROM reached
GROUP BY team_id
