-- The scales, with the draw at margin 0 in IMP-mode tournaments.
SELECT tournament_id, dimp, coalesce(draw, vpns) AS vpns, coalesce(draw, vpew) AS vpew
FROM (
    SELECT *, CASE WHEN scoring_mode = 'IMP' AND dimp = 0 THEN 3 * n / 2 END AS draw
    FROM tabvp LEFT JOIN {usable_settings} USING (tournament_id)
)
