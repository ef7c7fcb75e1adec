"""Tests that the ledger records each manual penalty exactly once."""

from teamscore.operators.ledger import build_full_ledger
from teamscore.plans.rescoring import accumulate_ledger
from tests.support.compare import values
from tests.support.rows import (
    append_rows,
    change,
    frame,
    make_opening_ledger_row,
    make_settings,
    write_archive,
)


def test_edits_are_aggregated_according_to_scoring_mode(spark):
    # Table number -> ([(old, new, suppressed), ...], expected home adjustment in BAM mode, then in IMP mode).
    cases = {
        1: ([(0, -1, 0), (-1, -1.5, 0)], -1.5, -1.5),
        2: ([(None, 2, 0)], 2, 0),
        3: ([(0, 1, 0), (1, None, 0), (None, 3, 0)], None, 1),
        4: ([(0, 5, 1), (5, 4, 0)], -1, -1),
        5: ([(2, 2, None)], 0, 0),
        6: ([(0, 0.1, 2), (0, 0.2, 2)], 0.3, 0.3),
    }
    edits = [
        (tournament, table, *edit)
        for tournament in (1, 2)
        for table, case in cases.items()
        for edit in case[0]
    ]
    changes = [
        change(
            seq, old, new, tournament_id=tournament, tabl=table, suppressed=suppressed
        )
        for seq, (tournament, table, old, new, suppressed) in enumerate(edits)
    ]
    ledger = build_full_ledger(
        frame(spark, "opening_ledger"),
        frame(spark, "match_changes", changes * 2),
        frame(
            spark,
            "tournament_settings",
            [make_settings("BAM"), make_settings("IMP", tournament_id=2)],
        ),
    )
    assert values(ledger, "tournament_id", "tabl", "h_adj") == [
        (tournament, table, case[tournament])
        for tournament in (1, 2)
        for table, case in cases.items()
    ]


def test_incremental_runs_apply_only_new_changes_and_preserve_existing_rows(
    spark, root, out
):
    def run_job():
        return values(
            accumulate_ledger(spark, str(root), out), "tabl", "h_adj", "manual_changes"
        )

    write_archive(
        root,
        tournament_settings=[make_settings()],
        opening_ledger=[
            make_opening_ledger_row(-0.5),
            make_opening_ledger_row(2, tabl=3),
        ],
        match_changes=[change(10, 0, -1)],
    )
    assert run_job() == run_job() == [(1, -1.5, 1), (3, 2, 0)]

    late_change = change(5, 0, -0.25)
    duplicate_change = change(10, 0, -1)
    other_match_change = change(11, 0, 1, tabl=2)
    append_rows(
        root,
        match_changes=[late_change, duplicate_change, other_match_change],
        opening_ledger=[make_opening_ledger_row(9, tabl=4)],
    )
    assert run_job() == [(1, -1.75, 2), (2, 1, 1), (3, 2, 0)]


def test_rejected_tournament_penalties_are_applied_after_settings_arrive(
    spark, root, out
):
    archive = write_archive(
        root,
        opening_ledger=[make_opening_ledger_row(-0.5)],
        match_changes=[change(1, 0, -1)],
    )
    assert values(accumulate_ledger(spark, archive, out)) == []

    append_rows(root, tournament_settings=[make_settings()])
    assert values(accumulate_ledger(spark, archive, out), "h_adj") == [(-1.5,)]
