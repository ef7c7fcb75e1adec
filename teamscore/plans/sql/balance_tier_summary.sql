-- By mode and length: the tiers, and what the shift does to the lead on boards.
SELECT scoring_mode, n::INT AS boardspersegment, count(*) AS segments,
       count(*) FILTER (3 * gap > max_saldo) AS top_tier,
       count(*) FILTER (max_saldo > 0 AND max_saldo BETWEEN 3 * gap AND 10 * gap) AS middle_tier,
       count(*) FILTER (max_saldo = 0 OR 10 * gap < max_saldo) AS level_tier,
       count(*) FILTER (max_saldo > 0 AND max_saldo IN (3 * gap, 10 * gap)) AS on_boundary,
       count(*) FILTER (max_saldo = 0) AS all_zero,
       count(*) FILTER (board_lead = 0 AND shift <> 0) AS ties_broken,
       count(*) FILTER (board_lead <> 0 AND shift = -board_lead) AS leads_cancelled,
       count(*) FILTER (sign(board_lead) * sign(board_lead + shift) = -1) AS leads_reversed
FROM {scored_segments}
GROUP BY ALL
