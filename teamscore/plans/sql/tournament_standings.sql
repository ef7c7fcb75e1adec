-- The teams of each tournament by their final victory points.
WITH ledger AS {accumulate_ledger}
SELECT tournament_id, team_id, team_name, count(*) AS appearances,
       count(*) FILTER (paired_boards > 0 AND points > against) AS wins,
       count(*) FILTER (paired_boards > 0 AND points = against) AS draws,
       count(*) FILTER (paired_boards > 0 AND points < against) AS losses,
       sum(points)::DOUBLE AS total_vp,
       (rank() OVER (PARTITION BY tournament_id ORDER BY sum(points) DESC))::INT AS place
FROM {appearances} LEFT JOIN teams USING (team_id)
GROUP BY tournament_id, team_id, team_name
