-- Every rescored match after a rescore of the archive and one of its pending tournaments. Nothing is unexplained.
WITH published AS (
    FROM {rescore_tournaments} WHERE status = 'rescored'
    UNION ALL
    FROM {rescore_archive} ANTI JOIN {pending_with_sheets} USING (tournament_id) WHERE status = 'rescored'
)
SELECT tournament_id, rnd, tabl, NULL::VARCHAR AS unexplained, corrh, corrv,
       corrh AS expected_corrh, corrv AS expected_corrv
FROM published
