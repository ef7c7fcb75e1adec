-- Each segment's balances and balance points.
SELECT tournament_id, rnd, segment, tabl, scoring_mode, h_saldo, v_saldo, max_saldo, shift,
       even_share + shift AS h_points, even_share - shift AS v_points
FROM (SELECT *, (scoring_mode = 'BAM')::INT * n / 2 AS even_share FROM {scored_segments})
