-- Each line of each score file with its status and typed fields.
WITH uploads AS (FROM score_uploads)
FROM {upload_lines}
