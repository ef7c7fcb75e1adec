-- The results of matches with a repairable board: from the scores as they are, and without those boards' copies.
WITH repairable AS (SELECT * FROM {unpaired_boards} WHERE repairable),
tidied AS (
    SELECT tournament_id, rnd, segment, tabl, board, room, score
    FROM scores ANTI JOIN repairable USING (tournament_id, rnd, segment, tabl, board)
    UNION ALL
    SELECT DISTINCT tournament_id, rnd, segment, tabl, board, room, score
    FROM scores SEMI JOIN repairable USING (tournament_id, rnd, segment, tabl, board)
)
SELECT tournament_id, rnd, tabl, repaired_boards, earlier.h_vp, earlier.v_vp,
       later.h_vp AS h_vp_repaired, later.v_vp AS v_vp_repaired,
       sign(earlier.h_vp - earlier.v_vp) <> sign(later.h_vp - later.v_vp) AS overturned
FROM (SELECT tournament_id, rnd, tabl, count(*) AS repaired_boards FROM repairable GROUP BY ALL)
JOIN {match_result} earlier USING (tournament_id, rnd, tabl)
JOIN (WITH scores AS (SELECT * FROM tidied) SELECT * FROM {match_result}) later USING (tournament_id, rnd, tabl)
