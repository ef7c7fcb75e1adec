-- The state of a match after each event, rebuilt from all events up to it.
WITH feed AS (
    SELECT DISTINCT tournament_id, rnd, tabl, board, room, seq, score, n
    FROM score_events JOIN {usable_settings} USING (tournament_id)
    WHERE segment = 1
), scores AS (
    -- Each state is scored as if it were a segment, numbered by its event.
    SELECT tournament_id, rnd, moment.seq AS segment, tabl, known.board, known.room, known.score
    FROM feed moment JOIN feed known USING (tournament_id, rnd, tabl)
    WHERE known.seq <= moment.seq
    QUALIFY row_number() OVER (PARTITION BY moment.seq, known.board, known.room ORDER BY known.seq DESC) = 1
), balances AS (
    SELECT seq, feed.tournament_id, feed.rnd, feed.tabl, n, count(outcome) AS paired_boards,
           coalesce(sum(h_raw), 0)::BIGINT AS h_saldo, coalesce(sum(v_raw), 0)::BIGINT AS v_saldo,
           coalesce(sum(outcome), 0) AS board_lead
    FROM feed LEFT JOIN {board_tallies} ON segment = seq
    GROUP BY seq, feed.tournament_id, feed.rnd, feed.tabl, n
)
SELECT seq, tournament_id, rnd, tabl, paired_boards, h_saldo, v_saldo, board_lead + shift AS margin
FROM {shifted_balances}
