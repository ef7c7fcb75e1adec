-- Each line of both upload tables and what becomes of it. A line with an award is judged again without that field.
WITH files AS (
    SELECT 'score_uploads' AS source, * FROM score_uploads
    UNION ALL BY NAME
    SELECT 'correction_uploads' AS source, * FROM correction_uploads
), plain AS (
    WITH uploads AS (SELECT struct_pack(source, id := upload_id) AS upload_id, tournament_id, body FROM files)
    SELECT *, string_split(raw_line, ',') AS fields, trim(fields[6], ' ') AS said,
           CASE WHEN status <> 'bad_value' THEN NULL
                WHEN said = 'A+' THEN 60 WHEN said = 'A' THEN 50 WHEN said = 'A-' THEN 40
                WHEN regexp_full_match(said, '0*([0-9]?[0-9]|100)%') THEN left(said, -1)::INT END AS award
    FROM {upload_lines}
), awarded AS (
    WITH uploads AS (
        SELECT struct_pack(upload_id, line_no, raw_line, award) AS upload_id, tournament_id,
               array_to_string(fields[1:5], ',') || ',,' || fields[7] || ' ' AS body
        FROM plain
        WHERE award IS NOT NULL
    )
    SELECT unnest(upload_id), * EXCLUDE (upload_id, line_no, raw_line) FROM {upload_lines} WHERE status = 'ok'
), judged AS (
    SELECT * EXCLUDE (fields, said, award) FROM plain ANTI JOIN awarded USING (upload_id, line_no)
    UNION ALL BY NAME
    FROM awarded
)
SELECT source, files.upload_id, line_no, files.tournament_id,
       CASE WHEN status <> 'ok' THEN status
            WHEN score IS NULL AND award IS NULL THEN 'blank'
            WHEN 1 = row_number() OVER (
                PARTITION BY files.tournament_id, rnd, segment, tabl, board, room, score IS NULL AND award IS NULL
                ORDER BY uploaded_at DESC, source, files.upload_id DESC, line_no DESC
            ) THEN 'applied'
            ELSE 'superseded' END AS status,
       rnd, segment, tabl, board, room, score, award, mecz, raw_line
FROM judged JOIN files ON judged.upload_id = struct_pack(source, id := files.upload_id)
