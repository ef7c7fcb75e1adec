-- The stored values that a rescore would change.
SELECT *, (new_value - coalesce(stored_value, 0))::DECIMAL(18, 4)::DOUBLE AS difference
FROM (
    SELECT tournament_id, rnd, tabl,
           unnest(['vph', 'vpv', 'corrh', 'corrv']) AS field,
           unnest([m.vph, m.vpv, m.corrh, m.corrv]) AS stored_value,
           unnest([r.vph, r.vpv, r.corrh, r.corrv]) AS new_value
    FROM team_matches m JOIN {rescore_archive} r USING (tournament_id, rnd, tabl)
)
WHERE stored_value::DECIMAL(18, 4) IS DISTINCT FROM new_value::DECIMAL(18, 4)
