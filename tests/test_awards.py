"""Tests for artificial board results awarded by a director, with hand-calculated expected values."""

import pyarrow as pa
from pyspark.sql.functions import col

from teamscore.functions.parsing import parse_award
from teamscore.plans.standings import score_artificial_results
from tests.support.compare import values
from tests.support.rows import (
    minutes_after_start,
    change,
    make_score_event,
    match,
    make_board_scores,
    make_settings,
    upload,
    write_archive,
)


def test_parse_award_accepts_only_exact_formats(spark):
    valid_cases = {
        "A+": 60,
        "A": 50,
        "A-": 40,
        "60%": 60,
        "0%": 0,
        "100%": 100,
        f"{'0' * 20}7%": 7,
    }
    malformed_fields = ["a+", "ave+", "0 %", "62.5%", "+10%", f"{'9' * 20}%"]
    invalid_cases = dict.fromkeys(
        [
            *malformed_fields,
            "101%",
            "-10%",
            "60",
            "%",
            "A++",
            "ace",
            "",
            "６０%",
            "A+\n",
        ]
    )
    fields_df = spark.createDataFrame(
        pa.table({"field": [*valid_cases, *invalid_cases]})
    )
    assert (
        dict(
            values(fields_df.select("field", parse_award(col("field")).alias("award")))
        )
        == valid_cases | invalid_cases
    )


def test_award_replaces_board_result(spark, root):
    # Each match has two tied boards and a third that home won 500 to 50, unless a paper sheet overrides them.
    sheet_lines = [
        "1,1,1,3,1,A+,1",
        "1,1,2,3,2,60%,1",
        "1,1,3,3,1,A+,1\n1,1,3,3,2,A+,1",
        "1,1,4,3,1,A-,1\n1,1,4,1,1,420,1",
        "1,1,5,3,1,A+,1",
        "1,1,6,3,3,A+,1\n1,1,6,3,1,62O,1",
        "1,1,99,3,1,A+,1",
    ]
    modes = {1: "IMP", 2: "BAM", 3: None}
    table_numbers = range(1, 7)
    keys = [
        dict(tournament_id=tournament_id, tabl=tabl)
        for tournament_id in modes
        for tabl in table_numbers
    ]
    archive = write_archive(
        root,
        tournament_settings=[
            make_settings(mode, 3, tournament_id=tournament_id)
            for tournament_id, mode in modes.items()
        ],
        team_matches=[match(**key) for key in keys],
        scores=[
            row
            for key in keys
            for row in make_board_scores((100, 100), (100, 100), (500, 50), **key)
        ],
        correction_uploads=[
            upload(
                tournament_id,
                "\n".join(sheet_lines[1:] * 2),
                tournament_id=tournament_id,
            )
            for tournament_id in modes
        ],
        score_uploads=[
            upload(
                tournament_id,
                f"{sheet_lines[0]}\n1,1,5,3,1,500,1",
                tournament_id=tournament_id,
                uploaded_at=minutes_after_start(1),
            )
            for tournament_id in modes
        ],
        score_events=[make_score_event(1, 3, 2, 980)],
        match_changes=[change(1, 0, -0.5, tabl=3)],
    )
    results_df = score_artificial_results(spark, archive)
    assert values(
        results_df, "tabl", "scoring_mode", "h_award", "v_award", "h_vp", "v_vp"
    ) == [
        (1, "BAM", 1.2, 0.8, 4.7, 4.3),
        (1, "IMP", 1.2, 0.8, 4.7, 4.3),
        (2, "BAM", 0.8, 1.2, 4.3, 4.7),
        (2, "IMP", 0.8, 1.2, 4.3, 4.7),
        (3, "BAM", 1.2, 1.2, 4.7, 4.7),
        (3, "IMP", 1.2, 1.2, 4.2, 4.7),
        (4, "BAM", 0.8, 1.2, 6.8, 2.2),
        (4, "IMP", 0.8, 1.2, 6.8, 2.2),
    ]
