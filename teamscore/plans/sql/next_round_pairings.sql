-- The tables of each tournament's next round, seated one at a time.
WITH RECURSIVE met AS (
    SELECT tournament_id, team_id, list(opponent) AS opponents
    FROM (
        SELECT tournament_id, home_team_id AS team_id, visitor_team_id AS opponent FROM team_matches
        UNION
        SELECT tournament_id, visitor_team_id, home_team_id FROM team_matches
    )
    GROUP BY ALL
), seating AS (
    SELECT tournament_id, 0 AS tabl, NULL::BIGINT AS team_id, NULL::BIGINT AS opponent_id, false AS rematch,
           list(team_id ORDER BY place, team_id) AS unseated
    FROM {tournament_standings}
    GROUP BY tournament_id
    UNION ALL
    SELECT tournament_id, tabl + 1, unseated[1], coalesce(unmet, unseated[2]), unmet IS NULL AND len(unseated) > 1,
           [team FOR team IN unseated[2:] IF team <> coalesce(unmet, unseated[2])]
    FROM (
        SELECT seating.tournament_id, tabl, unseated,
               [team FOR team IN unseated[2:] IF NOT list_contains(coalesce(opponents, []), team)][1] AS unmet
        FROM seating LEFT JOIN met ON met.tournament_id = seating.tournament_id AND met.team_id = unseated[1]
        WHERE len(unseated) > 0
    )
)
SELECT tournament_id, rnd, tabl, team_id, opponent_id, rematch
FROM seating
JOIN (SELECT tournament_id, max(rnd)::BIGINT + 1 AS rnd FROM team_matches GROUP BY ALL) USING (tournament_id)
WHERE tabl > 0
