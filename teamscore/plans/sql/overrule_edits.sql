-- The BAM matches with an edit that cleared a correction, when each such edit counts as a change to 0.
WITH clearing AS (
    SELECT tournament_id, rnd, tabl, count(*) AS ruled_edits
    FROM {correction_deltas} JOIN {usable_settings} USING (tournament_id)
    WHERE scoring_mode = 'BAM' AND (bam_h_delta IS NULL OR bam_v_delta IS NULL)
    GROUP BY ALL
), zeroed AS (
    SELECT * REPLACE (coalesce(new_corrh, 0) AS new_corrh, coalesce(new_corrv, 0) AS new_corrv) FROM match_changes
), logged AS {accumulate_ledger}, ledger AS (
    WITH match_changes AS (FROM zeroed) FROM {accumulate_ledger}
)
SELECT tournament_id, rnd, tabl, ruled_edits, logged.h_adj AS previous_h_adj, logged.v_adj AS previous_v_adj,
       ledger.h_adj, ledger.v_adj, corrh, corrv
FROM {rescored_matches}
JOIN clearing USING (tournament_id, rnd, tabl)
JOIN logged USING (tournament_id, rnd, tabl)
JOIN ledger USING (tournament_id, rnd, tabl)
