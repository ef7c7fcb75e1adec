-- Each manual change once, with its deltas under both modes.
SELECT DISTINCT seq, tournament_id, rnd, tabl, changed_at,
       (new_corrh::DECIMAL(18, 4) - coalesce(old_corrh::DECIMAL(18, 4), 0))::DOUBLE AS bam_h_delta,
       (new_corrv::DECIMAL(18, 4) - coalesce(old_corrv::DECIMAL(18, 4), 0))::DOUBLE AS bam_v_delta,
       coalesce(new_corrh::DECIMAL(18, 4) - old_corrh::DECIMAL(18, 4), 0)::DOUBLE AS imp_h_delta,
       coalesce(new_corrv::DECIMAL(18, 4) - old_corrv::DECIMAL(18, 4), 0)::DOUBLE AS imp_v_delta,
       reason
FROM match_changes
WHERE suppressed IS DISTINCT FROM 1
