-- Each match's way through the audit tables, when pending tournaments rest on all sources and others on stored scores.
WITH listed AS {pending_with_sheets}, ledger AS {accumulate_ledger}, published AS (
    FROM {consolidate_scores} SEMI JOIN listed USING (tournament_id)
    UNION ALL BY NAME
    FROM scores ANTI JOIN listed USING (tournament_id)
)
FROM (
    WITH scores AS (FROM published), completed AS (
        SELECT tournament_id, rnd, tabl, count(*) AS boards FROM {complete_boards} GROUP BY ALL
    ), paired AS (
        SELECT tournament_id, rnd, tabl, count(*) AS pairs, sum(h_bam) FILTER (segment = 1) AS h_bam
        FROM {board_scores}
        GROUP BY ALL
    )
    SELECT tournament_id, rnd, tabl, coalesce(boards, 0) AS complete_boards, coalesce(pairs, 0) AS paired_boards,
           h_bam, h_saldo, v_saldo, h_points, counted.h_total, counted.v_total, h_adj, v_adj, corrh, corrv
    FROM {rescored_matches}
    LEFT JOIN completed USING (tournament_id, rnd, tabl)
    LEFT JOIN paired USING (tournament_id, rnd, tabl)
    LEFT JOIN (FROM {segment_balances} NATURAL JOIN {segment_adjustments} WHERE segment = 1) counted
        USING (tournament_id, rnd, tabl)
    LEFT JOIN ledger USING (tournament_id, rnd, tabl)
)
