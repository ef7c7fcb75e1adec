-- Each side of a final result that has a team, given a relation named ledger.
SELECT * FROM (
    SELECT tournament_id, rnd, tabl, starts_at, paired_boards,
           unnest([1, 2]) AS side, unnest([home_team_id, visitor_team_id]) AS team_id,
           unnest([h_vp, v_vp])::DECIMAL(18, 4) AS points, unnest([v_vp, h_vp])::DECIMAL(18, 4) AS against,
           unnest([h_manual, v_manual])::DECIMAL(18, 4) AS manual
    FROM {final_results} JOIN team_matches USING (tournament_id, rnd, tabl)
)
WHERE team_id IS NOT NULL
