-- The teams whose total or place depends on manual amounts.
WITH ledger AS {accumulate_ledger}
SELECT * FROM (
    SELECT tournament_id, team_id, sum(points)::DOUBLE AS total_vp, sum(manual)::DOUBLE AS manual_vp,
           (rank() OVER (PARTITION BY tournament_id ORDER BY sum(points) DESC))::INT AS place,
           (rank() OVER (PARTITION BY tournament_id ORDER BY sum(points - manual) DESC))::INT AS place_without
    FROM {appearances}
    GROUP BY tournament_id, team_id
)
WHERE manual_vp <> 0 OR place <> place_without
