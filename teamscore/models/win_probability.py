"""Predict each side's win probability from the first half of a match."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, row_number, signum, sqrt

from teamscore.functions.clock import timestamp_literal
from teamscore.functions.scoring import Tally, max_balance
from teamscore.keys import MATCH_KEY
from teamscore.models.classifier import fit_classifier, quantize_feature
from teamscore.operators.boards import filter_counted_segment, pair_rooms
from teamscore.operators.settings import with_segment_size
from teamscore.skew.groups import find_large_groups, with_group_totals
from teamscore.skew.joins import join_lookup, force_shuffle_join
from teamscore.sources.scratch import materialize

OUTCOMES = ["home", "draw", "visitor"]

# Roughly what a board adds to a team's balance, between a part score and a game.
TYPICAL_SCORE = 300


def compute_half_time_tallies(
    matches: DataFrame, scores: DataFrame, settings: DataFrame
) -> DataFrame:
    """Tally the lower-numbered half of the boards in each dated, fully played match of two or more boards.

    ``label`` is the index of the final outcome in :data:`OUTCOMES`. Boards are sorted only after
    filtering to matches with the configured board count.
    """
    scores = filter_counted_segment(scores)
    board_tally = Tally.of_board()
    match_tally = Tally.from_columns("match_")
    num_boards = col("boardspersegment")
    large_matches = find_large_groups(scores, MATCH_KEY)
    pairs = force_shuffle_join(
        with_group_totals(
            pair_rooms(scores), MATCH_KEY, large_matches, **board_tally.named("match_")
        )
    )
    dated_matches = with_segment_size(
        matches.select(*MATCH_KEY, "starts_at").dropna(), settings
    )
    # When no match key is skewed, the windows, this join and the aggregation all share one shuffle of the boards.
    joined = (
        pairs.join(dated_matches, MATCH_KEY)
        if large_matches is None
        else join_lookup(pairs, dated_matches, MATCH_KEY)
    )
    return (
        joined.where((num_boards >= 2) & (match_tally.paired_boards == num_boards))
        .withColumn("label", (1 - signum(match_tally.margin(num_boards))).cast("int"))
        .withColumn(
            "turn", row_number().over(Window.partitionBy(MATCH_KEY).orderBy("board"))
        )
        .where(col("turn") <= num_boards / 2)
        .groupBy(*MATCH_KEY, "starts_at", num_boards, "label")
        .agg(*board_tally.summed())
    )


def predict_win_probabilities(
    half_time_tallies: DataFrame, learn_before: datetime
) -> DataFrame:
    """Train on matches before ``learn_before``; return the outcome and class probabilities of those from then on."""
    features = _build_features()
    examples = materialize(half_time_tallies.withColumns(features))
    is_training = col("starts_at") < timestamp_literal(learn_before)
    classifier = fit_classifier(
        examples.where(is_training), list(features), col("label"), len(OUTCOMES)
    )
    return classifier.with_probabilities(examples.where(~is_training)).select(
        *MATCH_KEY,
        get(lit(OUTCOMES), "label").alias("outcome"),
        *(
            col("probability")[index].alias(f"p_{outcome}")
            for index, outcome in enumerate(OUTCOMES)
        ),
    )


def _build_features() -> dict[str, Column]:
    """Build the board and balance leads, normalized for the remaining boards, and the features that predict a draw."""
    tally = Tally.from_columns()
    num_boards = col("boardspersegment")
    remaining_boards = num_boards - tally.paired_boards
    projected_balance = (
        max_balance(tally.h_saldo, tally.v_saldo) + remaining_boards * TYPICAL_SCORE
    )
    board_lead = quantize_feature(tally.board_lead / sqrt(remaining_boards), 20)
    balance_lead = quantize_feature(
        (tally.h_saldo - tally.v_saldo) / projected_balance, 50
    )
    return {
        "lead_on_boards": board_lead,
        "lead_on_balance": balance_lead,
        "gap_on_boards": F.abs(board_lead),
        "gap_on_balance": F.abs(balance_lead),
        "shortness": quantize_feature(1 / remaining_boards, 20),
    }
