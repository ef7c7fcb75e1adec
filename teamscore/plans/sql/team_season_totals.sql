-- Each team's yearly record. Wins that follow the same number of setbacks form one streak.
WITH ledger AS {accumulate_ledger},
played AS (
    SELECT *, year(starts_at AT TIME ZONE 'UTC')::INT AS season
    FROM {appearances}
    WHERE paired_boards > 0 AND starts_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (points <= against)
                  OVER (PARTITION BY team_id, season ORDER BY starts_at, tournament_id, rnd, tabl, side) AS setbacks
    FROM played
), streaks AS (
    SELECT *, count(*) FILTER (points > against) OVER (PARTITION BY team_id, season, setbacks) AS streak
    FROM numbered
)
SELECT team_id, season, count(DISTINCT tournament_id) AS tournaments, count(*) AS appearances,
       sum(paired_boards)::BIGINT AS boards, sum(points)::DOUBLE AS vp_for, sum(against)::DOUBLE AS vp_against,
       count(*) FILTER (points > against) AS wins, max(streak) AS longest_streak
FROM streaks
GROUP BY team_id, season
