-- Tiers and outcomes under each combination of tie margin and thresholds.
WITH rules AS (
    SELECT *, unnest([2, 3, 4]) AS high_divisor
    FROM (SELECT *, unnest([5, 10, 20]) AS low_divisor FROM (SELECT unnest([0, 10, 20]) AS tie_margin))
), leads AS (
    SELECT tournament_id, rnd, segment, tabl, tie_margin,
           count(*) FILTER (difference > tie_margin) - count(*) FILTER (difference < -tie_margin) AS other_lead
    FROM (SELECT *, unnest([0, 10, 20]) AS tie_margin FROM {pair_rooms} WHERE segment = 1)
    GROUP BY tournament_id, rnd, segment, tabl, tie_margin
), judged AS (
    SELECT tie_margin, low_divisor, high_divisor, sign(board_lead + shift) AS actual,
           CASE WHEN max_saldo = 0 OR gap * low_divisor < max_saldo THEN 'level'
                WHEN gap * high_divisor <= max_saldo THEN 'middle'
                WHEN gap * high_divisor > max_saldo THEN 'top' END AS tier,
           sign(other_lead + sign(h_saldo - v_saldo)
                * CASE tier WHEN 'top' THEN n / 2 WHEN 'middle' THEN 1 ELSE 0 END) AS outcome
    FROM rules
    LEFT JOIN (SELECT * FROM leads JOIN {scored_segments} USING (tournament_id, rnd, segment, tabl))
        USING (tie_margin)
)
SELECT tie_margin, low_divisor, high_divisor,
       count(*) FILTER (tier = 'top') AS top_tier, count(*) FILTER (tier = 'middle') AS middle_tier,
       count(*) FILTER (tier = 'level') AS level_tier, count(*) FILTER (outcome > 0) AS home_wins,
       count(*) FILTER (outcome = 0) AS draws, count(*) FILTER (outcome < 0) AS visitor_wins,
       count(*) FILTER (outcome <> actual) AS changed
FROM judged
GROUP BY ALL
