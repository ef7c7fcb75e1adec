-- The matches with scored segments other than the first.
SELECT tournament_id, rnd, tabl,
       list(segment ORDER BY segment) FILTER (segment <> 1) AS segments,
       (sum(paired_boards) FILTER (segment <> 1))::BIGINT AS ignored_boards,
       sum(h_total) FILTER (segment <> 1) AS h_ignored,
       sum(v_total) FILTER (segment <> 1) AS v_ignored,
       coalesce(max(h_total) FILTER (segment = 1), 0) AS h_applied,
       coalesce(max(v_total) FILTER (segment = 1), 0) AS v_applied,
       bool_or(segment = 1) AS has_first_segment
FROM {segment_adjustments}
GROUP BY tournament_id, rnd, tabl
HAVING bool_or(segment <> 1)
