-- Home's margin in percent of the points at stake, in each played match of two different teams.
SELECT tournament_id, rnd, tabl, home_team_id, visitor_team_id, starts_at,
       100 * (board_lead + shift) / (3 * n) AS edge
FROM team_matches JOIN {scored_segments} USING (tournament_id, rnd, tabl)
WHERE segment = 1 AND n > 0 AND home_team_id <> visitor_team_id
