-- The teams that share a place, ranked by their margin in the played matches among them.
WITH ledger AS {accumulate_ledger},
tied AS (
    SELECT tournament_id, team_id, total_vp, place, count(*) OVER (PARTITION BY tournament_id, place) AS tied_teams
    FROM {tournament_standings}
    QUALIFY tied_teams > 1
), sides AS (SELECT * FROM {appearances} JOIN tied USING (tournament_id, team_id) WHERE paired_boards > 0),
mutual AS (
    SELECT tournament_id, own.team_id, count(*) AS meetings, sum(own.points - other.points) AS margin
    FROM sides own JOIN sides other USING (tournament_id, rnd, tabl, place)
    WHERE own.team_id <> other.team_id
    GROUP BY ALL
)
SELECT tied.*, coalesce(meetings, 0) AS mutual_matches, coalesce(margin, 0)::DOUBLE AS mutual_margin,
       (place - 1 + rank() OVER (PARTITION BY tournament_id, place ORDER BY coalesce(margin, 0) DESC))::INT
           AS final_place
FROM tied LEFT JOIN mutual USING (tournament_id, team_id)
