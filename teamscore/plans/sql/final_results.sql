-- The final victory points of the matches of usable tournaments, given a relation named ledger.
SELECT tournament_id, rnd, tabl, scoring_mode, coalesce(boards, 0) AS paired_boards,
       (coalesce(CASE scoring_mode WHEN 'IMP' THEN vph ELSE h_shown END, 0) + corrh)::DECIMAL(18, 4)::DOUBLE AS h_vp,
       (coalesce(CASE scoring_mode WHEN 'IMP' THEN vpv ELSE v_shown END, 0) + corrv)::DECIMAL(18, 4)::DOUBLE AS v_vp,
       h_manual, v_manual
FROM {rescored_matches}
LEFT JOIN (
    SELECT tournament_id, rnd, tabl, count(*) AS boards,
           sum(1 + sign(difference)) AS h_shown, sum(1 - sign(difference)) AS v_shown
    FROM {pair_rooms}
    GROUP BY ALL
) USING (tournament_id, rnd, tabl)
