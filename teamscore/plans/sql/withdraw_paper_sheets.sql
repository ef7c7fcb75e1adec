-- The matches that damaged correction sheets speak about, rescored from all sources but those sheets.
WITH on_sheets AS (
    FROM {paper_lines} WHERE source = 'correction_uploads'
), damaged AS (
    SELECT upload_id FROM on_sheets WHERE status IN ('field_count', 'bad_key', 'bad_value')
), named AS (
    SELECT tournament_id, rnd, tabl, count(*) AS sheet_lines
    FROM on_sheets SEMI JOIN damaged USING (upload_id)
    WHERE status IN ('applied', 'superseded')
    GROUP BY ALL
), standing AS (
    FROM correction_uploads ANTI JOIN damaged USING (upload_id)
), remaining AS (
    WITH correction_uploads AS (FROM standing) FROM {consolidate_scores}
), slots AS (
    SELECT DISTINCT tournament_id, rnd, segment, tabl, board, room, source FROM remaining
), ledger AS {accumulate_ledger}
SELECT tournament_id, rnd, tabl, sheet_lines, count(*) FILTER (source = 'paper') AS paper_slots,
       count(*) FILTER (source = 'feed') AS feed_slots, count(*) FILTER (source = 'stored') AS stored_slots,
       vph, vpv, corrh, corrv
FROM (WITH scores AS (FROM remaining) FROM {rescored_matches})
JOIN named USING (tournament_id, rnd, tabl)
LEFT JOIN slots USING (tournament_id, rnd, tabl)
GROUP BY ALL
