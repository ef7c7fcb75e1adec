-- The boards without which their match, scored again from the other boards, has another outcome.
WITH counted AS (SELECT * FROM {board_tallies} JOIN {usable_settings} USING (tournament_id) WHERE segment = 1),
without_board AS (
    WITH balances AS (
        SELECT tournament_id, rnd, segment, tabl, own.board, own.open_score, own.closed_score, own.n,
               coalesce(sum(other.h_raw) FILTER (other.board <> own.board), 0) AS h_saldo,
               coalesce(sum(other.v_raw) FILTER (other.board <> own.board), 0) AS v_saldo,
               coalesce(sum(other.outcome) FILTER (other.board <> own.board), 0) AS board_lead
        FROM counted own JOIN counted other USING (tournament_id, rnd, segment, tabl)
        GROUP BY tournament_id, rnd, segment, tabl, own.board, own.open_score, own.closed_score, own.n
    )
    SELECT * FROM {shifted_balances}
)
SELECT tournament_id, rnd, tabl, board, open_score, closed_score,
       whole.board_lead + whole.shift AS margin, rest.board_lead + rest.shift AS margin_without
FROM without_board rest JOIN {scored_segments} whole USING (tournament_id, rnd, segment, tabl)
WHERE sign(margin) <> sign(margin_without)
