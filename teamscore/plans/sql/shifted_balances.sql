-- Adds the shift to a relation named balances, which has h_saldo, v_saldo and n.
SELECT *,
       (sign(h_saldo - v_saldo)::BIGINT * CASE
            WHEN 3 * least(h_saldo, v_saldo) < 2 * greatest(h_saldo, v_saldo) THEN n
            WHEN 10 * least(h_saldo, v_saldo) <= 9 * greatest(h_saldo, v_saldo) THEN 2
            ELSE 0
        END)::DOUBLE / 2 AS shift
FROM balances
