-- The links in each match's chain of corrections that do not start where the one before ended.
WITH links AS (
    SELECT DISTINCT tournament_id, rnd, tabl, seq, old_corrh, old_corrv, new_corrh, new_corrv FROM match_changes
    UNION ALL
    SELECT tournament_id, rnd, tabl, NULL, corrh, corrv, NULL, NULL FROM team_matches
), gaps AS (
    SELECT tournament_id, rnd, tabl, (row_number() OVER in_order)::INT AS link, seq,
           (coalesce(old_corrh, 0) - coalesce(lag(new_corrh, 1, h_adj) OVER in_order, 0))::DECIMAL(18, 4) AS h,
           (coalesce(old_corrv, 0) - coalesce(lag(new_corrv, 1, v_adj) OVER in_order, 0))::DECIMAL(18, 4) AS v
    FROM links LEFT JOIN opening_ledger USING (tournament_id, rnd, tabl)
    WINDOW in_order AS (PARTITION BY tournament_id, rnd, tabl ORDER BY seq NULLS LAST)
)
SELECT tournament_id, rnd, tabl, link, seq,
       CASE WHEN link = 1 THEN 'before_log' WHEN seq IS NOT NULL THEN 'inside_log' ELSE 'after_log' END AS stage,
       h::DOUBLE AS h_gap, v::DOUBLE AS v_gap
FROM gaps
WHERE h <> 0 OR v <> 0
