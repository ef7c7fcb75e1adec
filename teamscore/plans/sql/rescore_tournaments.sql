-- Every match after the tournaments with new scores or sheets were rescored from their consolidated scores.
WITH consolidated AS {consolidate_scores}, listed AS {pending_with_sheets}, rescored AS (
    WITH scores AS (FROM consolidated) FROM {rescore_archive}
)
FROM rescored SEMI JOIN listed USING (tournament_id)
UNION ALL
SELECT tournament_id, rnd, tabl, 'untouched', NULL, vph, vpv, corrh, corrv
FROM team_matches ANTI JOIN listed USING (tournament_id)
