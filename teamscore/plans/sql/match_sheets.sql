-- One sheet per played match.
WITH lines AS (
    SELECT *, (1 + sign(difference))::INT AS shown,
           CASE WHEN abs(difference) = 10 OR (scoring_mode = 'IMP' AND abs(difference) < 10) THEN 1
                ELSE shown END AS awarded
    FROM {pair_rooms} JOIN {usable_settings} USING (tournament_id)
    WHERE segment = 1
), sheets AS (
    SELECT tournament_id, rnd, segment, tabl,
           list(struct_pack(board, open_score, closed_score, shown, awarded) ORDER BY board) AS boards,
           count(*) FILTER (shown <> awarded) AS near_ties,
           sum(awarded)::BIGINT AS h_boards, sum(2 - awarded)::BIGINT AS v_boards
    FROM lines
    GROUP BY ALL
)
SELECT tournament_id, rnd, tabl, home.team_name AS home_name, visitor.team_name AS visitor_name,
       boards, near_ties, h_boards, v_boards, h_saldo, v_saldo,
       n / 2 + shift AS h_balance, n / 2 - shift AS v_balance,
       coalesce(h_adj, 0) AS h_manual, coalesce(v_adj, 0) AS v_manual
FROM sheets
JOIN {scored_segments} USING (tournament_id, rnd, segment, tabl)
JOIN team_matches USING (tournament_id, rnd, tabl)
LEFT JOIN {accumulate_ledger} USING (tournament_id, rnd, tabl)
LEFT JOIN teams home ON home.team_id = home_team_id
LEFT JOIN teams visitor ON visitor.team_id = visitor_team_id
