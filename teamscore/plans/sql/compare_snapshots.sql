-- The matches that change when the pending tournaments go from their stored scores to those of all sources.
WITH ledger AS {accumulate_ledger}, consolidated AS {consolidate_scores}, earlier AS {rescored_matches}, later AS (
    WITH scores AS (FROM consolidated) FROM {rescored_matches}
), old_scores AS (
    SELECT tournament_id, rnd, tabl, segment, board, room, score FROM scores WHERE score IS NOT NULL
), new_scores AS (
    SELECT tournament_id, rnd, tabl, segment, board, room, score FROM consolidated WHERE score IS NOT NULL
), slots AS (
    SELECT tournament_id, rnd, tabl, count(DISTINCT (segment, board, room)) AS changed_slots
    FROM ((FROM old_scores EXCEPT ALL FROM new_scores) UNION ALL (FROM new_scores EXCEPT ALL FROM old_scores))
    GROUP BY ALL
)
SELECT tournament_id, rnd, tabl, 'changed' AS kind, earlier.scoring_mode AS old_mode, later.scoring_mode AS new_mode,
       earlier.corrh AS old_corrh, later.corrh AS new_corrh, earlier.corrv AS old_corrv, later.corrv AS new_corrv,
       (later.h_total - earlier.h_total)::DECIMAL(18, 4)::DOUBLE AS h_total_change,
       (later.v_total - earlier.v_total)::DECIMAL(18, 4)::DOUBLE AS v_total_change,
       0::DOUBLE AS h_manual_change, 0::DOUBLE AS v_manual_change, changed_slots
FROM earlier
JOIN later USING (tournament_id, rnd, tabl)
JOIN slots USING (tournament_id, rnd, tabl)
SEMI JOIN {pending_with_sheets} USING (tournament_id)
WHERE (earlier.vph, earlier.vpv, earlier.corrh, earlier.corrv)
      IS DISTINCT FROM (later.vph, later.vpv, later.corrh, later.corrv)
