-- The entered scores that are not ordinary table results.
SELECT tournament_id, rnd, segment, tabl, board, room, score, mecz,
       score % 10 <> 0 AS not_in_tens, abs(score::BIGINT) > 7600 AS out_of_range,
       mecz IS DISTINCT FROM 1 AS not_for_match, difference IS NOT NULL AS counted
FROM scores LEFT JOIN {pair_rooms} USING (tournament_id, rnd, segment, tabl, board)
WHERE score IS NOT NULL AND (not_in_tens OR out_of_range OR not_for_match)
