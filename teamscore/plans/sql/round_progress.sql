-- How far each round's matches have come.
WITH progress AS (
    SELECT tournament_id, rnd, n, coalesce(paired_boards, 0) AS k,
           home_team_id IS NOT NULL AND visitor_team_id IS NOT NULL AS contested
    FROM team_matches
    JOIN {usable_settings} USING (tournament_id)
    LEFT JOIN (SELECT tournament_id, rnd, tabl, paired_boards FROM {scored_segments} WHERE segment = 1)
        USING (tournament_id, rnd, tabl)
)
SELECT tournament_id, rnd,
       count(*) FILTER (NOT contested) AS byes,
       count(*) FILTER (contested AND k = 0) AS unstarted,
       count(*) FILTER (contested AND k > 0 AND k < n) AS in_progress,
       count(*) FILTER (contested AND k > 0 AND k >= n) AS finished,
       coalesce(sum(n - k) FILTER (contested AND k < n), 0)::BIGINT AS missing_boards,
       bool_and(NOT contested OR (k > 0 AND k >= n)) AS is_final
FROM progress
GROUP BY tournament_id, rnd
