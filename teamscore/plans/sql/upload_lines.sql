-- Each line of each file with its status and typed fields, given a relation named uploads.
WITH pieces AS (
    SELECT upload_id, tournament_id,
           string_split(CASE WHEN starts_with(body, chr(65279)) THEN body[2:] ELSE body END, chr(10)) AS pieces
    FROM uploads
), numbered AS (
    SELECT upload_id, tournament_id, unnest(pieces) AS piece, unnest(range(1, len(pieces) + 1))::INT AS line_no
    FROM pieces
), parsed AS (
    SELECT *,
           CASE WHEN ends_with(piece, chr(13)) THEN left(piece, -1) ELSE piece END AS raw_line,
           [trim(field, ' ') FOR field IN string_split(raw_line, ',')] AS fields,
           [CASE WHEN regexp_full_match(field, '[+-]?[0-9]+') THEN try_cast(field AS INT) END
            FOR field IN fields] AS numbers
    FROM numbered
), judged AS (
    SELECT *,
           CASE WHEN len(fields) <> 7 THEN 'field_count'
                WHEN list_count(numbers[1:5]) < 5 THEN 'bad_key'
                WHEN numbers[6] IS NULL AND fields[6] NOT IN ('', '\N') THEN 'bad_value'
                WHEN numbers[7] IS NULL AND fields[7] NOT IN ('', '\N') THEN 'bad_value'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN numbers END AS typed
    FROM parsed
    WHERE raw_line NOT IN ('', 'rnd,segment,tabl,board,room,score,mecz')
)
SELECT upload_id, line_no, tournament_id, status, typed[1] AS rnd, typed[2] AS segment, typed[3] AS tabl,
       typed[4] AS board, typed[5] AS room, typed[6] AS score, typed[7] AS mecz, raw_line
FROM judged
