-- The rules of the tournaments that can be scored.
SELECT tournament_id, boardspersegment::BIGINT AS n, scoring_mode
FROM (SELECT *, count(*) OVER (PARTITION BY tournament_id) AS copies FROM tournament_settings)
WHERE copies = 1 AND boardspersegment IS NOT NULL AND scoring_mode IN ('BAM', 'IMP')
