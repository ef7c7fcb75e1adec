-- Each team's total and place after every round from its first.
WITH ledger AS {accumulate_ledger},
earned AS (SELECT tournament_id, rnd, team_id, sum(points) AS points FROM {appearances} GROUP BY ALL),
totals AS (
    SELECT tournament_id, calendar.rnd, team_id,
           coalesce(sum(points) FILTER (earned.rnd = calendar.rnd), 0)::DOUBLE AS round_vp,
           sum(points)::DOUBLE AS total_vp,
           (rank() OVER (PARTITION BY tournament_id, calendar.rnd ORDER BY sum(points) DESC))::INT AS place
    FROM (SELECT DISTINCT tournament_id, rnd FROM {final_results}) calendar JOIN earned USING (tournament_id)
    WHERE earned.rnd <= calendar.rnd
    GROUP BY tournament_id, calendar.rnd, team_id
)
SELECT *, lag(place) OVER (PARTITION BY tournament_id, team_id ORDER BY rnd) - place AS places_gained FROM totals
