-- The scores, of which those in IMP-mode tournaments no longer count.
SELECT s.* REPLACE (CASE WHEN scoring_mode = 'IMP' THEN 0 ELSE mecz END AS mecz)
FROM scores s LEFT JOIN {usable_settings} USING (tournament_id)
