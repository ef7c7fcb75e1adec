-- The ledger sides that hold a null, and what their other amounts add up to.
WITH sides AS (
    SELECT tournament_id, rnd, tabl, seq, unnest(['home', 'visitor']) AS side, unnest([h, v]) AS amount
    FROM {ledger_amounts}
), voided AS (
    SELECT tournament_id, rnd, tabl, side,
           first(seq ORDER BY seq NULLS FIRST) FILTER (amount IS NULL) AS first_null_seq,
           coalesce(sum(amount), 0)::DOUBLE AS lost_amount
    FROM sides
    GROUP BY tournament_id, rnd, tabl, side
    HAVING count(amount) < count(*)
)
SELECT tournament_id, rnd, tabl, side, CASE WHEN first_null_seq IS NULL THEN 'opening' ELSE 'change' END AS cause,
       first_null_seq, lost_amount
FROM voided
