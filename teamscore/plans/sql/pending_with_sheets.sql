-- The tournaments with events, score files or correction sheets since their last rescore.
WITH any_uploads AS (FROM score_uploads UNION ALL BY NAME FROM correction_uploads)
SELECT tournament_id FROM (WITH score_uploads AS (FROM any_uploads) FROM {pending_rescores})
