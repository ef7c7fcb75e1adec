"""Sample boards to audit against the paper score sheets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    lit,
    row_number,
    shiftright,
    xxhash64,
)

from teamscore.keys import BOARD_KEY, TOURNAMENT_KEY
from teamscore.operators.boards import pair_rooms
from teamscore.skew.groups import find_large_groups


def audit_sample(scores: DataFrame, one_in: int = 50, seed: int = 0) -> DataFrame:
    """Return a simple random sample of exactly one in ``one_in`` of each tournament's paired boards, rounded up.

    Each board's key is hashed with the seed into ``ticket``, and the lowest hashes are selected. The
    sample is therefore independent of row order and partitioning.
    """
    if one_in < 1:
        raise ValueError("one_in must be at least 1")
    sample_size = ceil(col("population") / one_in)
    hashed_boards = pair_rooms(scores).withColumn(
        "ticket", xxhash64(lit(seed), *BOARD_KEY)
    )
    rank_columns = {
        "population": count("*").over(Window.partitionBy(TOURNAMENT_KEY)),
        "turn": _sample_rank(TOURNAMENT_KEY),
    }
    large_groups = find_large_groups(scores, TOURNAMENT_KEY)
    if large_groups is None:
        ranked_boards = hashed_boards.withColumns(rank_columns)
    else:
        candidates = _rank_sample_candidates(
            large_groups.inside(hashed_boards), large_groups.rows, sample_size
        )
        ranked_boards = (
            large_groups.outside(hashed_boards)
            .withColumns(rank_columns)
            .unionByName(candidates)
        )
    return ranked_boards.where(col("turn") <= sample_size).select(
        *BOARD_KEY, "open_score", "closed_score", "population"
    )


def _rank_sample_candidates(
    hashed_boards: DataFrame, max_rows: int, sample_size: Column
) -> DataFrame:
    """Return enough of the lowest-hash boards to fill the sample, with their ``population`` and rank (``turn``).

    To avoid sorting a whole tournament, hashes are binned by their leading bits into about ``sqrt(max_rows)``
    bins. Cumulative counts determine which bins the sample needs, and only those are sorted, each independently.
    """
    bin_key = [*TOURNAMENT_KEY, "bin"]
    binned = hashed_boards.withColumn(
        "bin", shiftright("ticket", 63 - max_rows.bit_length() // 2)
    )
    tournament_window = Window.partitionBy(TOURNAMENT_KEY)
    bin_size = col("count")
    rank_offset = F.sum(bin_size).over(tournament_window.orderBy("bin")) - bin_size
    candidate_bins = (
        binned.groupBy(bin_key)
        .count()
        .select(
            *bin_key,
            F.sum(bin_size).over(tournament_window).alias("population"),
            rank_offset.alias("ahead")
        )
        .where(col("ahead") < sample_size)
    )
    rank = col("ahead") + _sample_rank(bin_key)
    return binned.join(candidate_bins, bin_key).select(
        *hashed_boards.columns, "population", rank.alias("turn")
    )


def _sample_rank(partition_key: list[str]) -> Column:
    return row_number().over(
        Window.partitionBy(partition_key).orderBy("ticket", *BOARD_KEY)
    )
