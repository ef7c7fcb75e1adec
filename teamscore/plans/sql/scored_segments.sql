-- Every played segment of a usable tournament with its sums, rules and shift.
WITH balances AS (
    SELECT tournament_id, rnd, segment, tabl, scoring_mode, n, count(*) AS paired_boards,
           sum(h_raw)::BIGINT AS h_saldo, sum(v_raw)::BIGINT AS v_saldo,
           sum(outcome)::BIGINT AS board_lead, sum(taken_back)::BIGINT AS taken_back
    FROM {board_tallies} JOIN {usable_settings} USING (tournament_id)
    GROUP BY ALL
)
SELECT *, greatest(h_saldo, v_saldo) AS max_saldo, abs(h_saldo - v_saldo) AS gap
FROM {shifted_balances}
