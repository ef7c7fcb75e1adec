-- The IMP-mode tournaments without exactly one scale row for margin 0.
SELECT tournament_id,
       CASE WHEN draw_rows > 1 THEN 'repeated_draw_row' WHEN scale_rows > 0 THEN 'no_draw_row' ELSE 'no_scale' END
           AS finding,
       scale_rows, draw_rows, 3 * boardspersegment::BIGINT / 2 AS draw_vp
FROM {archive_inventory}
WHERE scoring_mode = 'IMP' AND draw_rows <> 1
