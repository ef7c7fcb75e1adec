"""Swiss pairings: pair teams that are closest in the standings while avoiding rematches."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    explode,
    get,
    inline,
    isnull,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    udf,
)
from pyspark.sql.pandas.types import from_arrow_schema

from teamscore.keys import ENTRANT_KEY, TOURNAMENT_KEY
from teamscore.operators.standings import aggregate_team_totals
from teamscore.session import add_package_to_worker_path
from teamscore.skew.groups import LargeGroups, find_large_groups, group_rows
from teamscore.skew.histories import transform_ordered_log, with_running_sums
from teamscore.skew.joins import join_lookup, force_shuffle_join
from teamscore.sources.scratch import materialize

_PAIRINGS_SCHEMA = pa.schema(
    {
        "tournament_id": "int64",
        "tabl": "int32",
        "team_id": "int64",
        "opponent_id": "int64",
        "rematch": "bool",
    }
)
_PAIRINGS_PER_BATCH = 10_000

_RANGE_KEY = [*TOURNAMENT_KEY, "part"]
_RUN_SCHEMA = "pairs array<struct<team_id: long, opponent_id: long>>, exit array<long>"

# A team ID and the IDs of its previous opponents.
Entrant = tuple[int, Iterable[int]]


def next_round_pairings(results: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute each tournament's next-round pairings for all teams in its standings.

    Normal-sized tournaments are streamed through :func:`seat_teams`. A tournament too large for one task
    is range-partitioned by standing and paired in parallel, with the same result.
    """
    add_package_to_worker_path(results.sparkSession)
    unpivot_expr = "stack(2, home_team_id, visitor_team_id, visitor_team_id, home_team_id) AS (team_id, opponent)"
    past_opponents = (
        matches.selectExpr(*TOURNAMENT_KEY, unpivot_expr)
        .dropna()
        .groupBy(ENTRANT_KEY)
        .agg(collect_set("opponent").alias("met"))
    )
    standing = struct((0 - col("total_vp")).alias("behind"), "team_id").alias(
        "standing"
    )
    totals = aggregate_team_totals(results).join(past_opponents, ENTRANT_KEY, "left")
    entrants = materialize(
        totals.select(*ENTRANT_KEY, coalesce("met", array()).alias("met"), standing)
    )

    large_groups = find_large_groups(entrants, TOURNAMENT_KEY)
    pairings = _seat_in_order(
        entrants if large_groups is None else large_groups.outside(entrants)
    )
    if large_groups is not None:
        pairings = pairings.unionByName(
            _seat_in_ranges(large_groups.inside(entrants), large_groups)
        )
    next_rounds = matches.groupBy(TOURNAMENT_KEY).agg(
        (F.max("rnd").cast("long") + 1).alias("rnd")
    )
    return join_lookup(pairings, next_rounds, TOURNAMENT_KEY).select(
        *TOURNAMENT_KEY, "rnd", *_PAIRINGS_SCHEMA.names[1:]
    )


def seat_teams(standings: Iterable[Entrant]) -> Iterator[tuple[int, int | None, bool]]:
    """Yield ``(team, opponent, rematch)`` for each pairing. The opponent is None for a bye.

    The highest-ranked unpaired team plays the highest-ranked team it has not yet played, falling back to
    the highest-ranked remaining team. Only skipped teams are buffered in memory, and a team skips only
    its previous opponents.
    """
    remaining, skipped = iter(standings), {}
    while True:
        if not skipped:
            skipped.update(islice(remaining, 1))
        if not skipped:
            return
        team = next(iter(skipped))
        past_opponents = set(skipped.pop(team))
        opponent = next(
            (candidate for candidate in skipped if candidate not in past_opponents),
            None,
        )
        while opponent is None and (entrant := next(remaining, None)):
            skipped.update([entrant])
            opponent = None if entrant[0] in past_opponents else entrant[0]
        if opponent is None:
            opponent = next(iter(skipped), None)
        skipped.pop(opponent, None)
        yield team, opponent, opponent in past_opponents


def pair_arrivals(
    waiting: list[int | None], arrivals: Iterable[Entrant]
) -> tuple[list[tuple[int, int]], list[int]]:
    """Pair each arriving team with the highest-ranked ``waiting`` team it has not played, or enqueue it.

    Returns the pairs and the remaining queue. The pairs match those of :func:`seat_teams` up to the first
    team that never leaves the queue, so a range of the standings depends on earlier ranges only through
    the queue.
    """
    waiting, pairs = list(waiting), []
    for team, past_opponents in arrivals:
        opponent_index = next(
            (
                i
                for i, candidate in enumerate(waiting)
                if candidate not in past_opponents
            ),
            None,
        )
        if opponent_index is None:
            waiting.append(team)
        else:
            pairs.append((waiting.pop(opponent_index), team))
    return pairs, waiting


def _seat_in_order(entrants: DataFrame) -> DataFrame:
    sorted_entrants = entrants.repartition(*TOURNAMENT_KEY).sortWithinPartitions(
        *TOURNAMENT_KEY, "standing"
    )
    return sorted_entrants.select(*ENTRANT_KEY, "met").mapInArrow(
        _seat_tournaments, from_arrow_schema(_PAIRINGS_SCHEMA)
    )


def _seat_in_ranges(entrants: DataFrame, large_groups: LargeGroups) -> DataFrame:
    """Pair large tournaments in parallel over ranges of their standings.

    A ``stuck`` team has played every team still unpaired at its turn, so only those few are paired sequentially.
    """
    runs = _compute_candidate_runs(
        entrants, math.ceil(large_groups.rows / group_rows(entrants.sparkSession))
    )
    resolve_chain_udf = udf(
        _resolve_run_chain,
        "array<struct<part: int, entry: array<long>, exit: array<long>>>",
        useArrow=True,
    )
    chains = runs.groupBy(TOURNAMENT_KEY).agg(
        collect_list(struct("part", "entry", "exit")).alias("runs")
    )
    chains = materialize(
        chains.select(*TOURNAMENT_KEY, resolve_chain_udf("runs").alias("chain"))
    )
    selected_runs = runs.join(
        chains.select(*TOURNAMENT_KEY, inline("chain")),
        [*_RANGE_KEY, "entry"],
        "left_semi",
    )

    standings = entrants.select(*ENTRANT_KEY, "standing")
    first_unpaired = chains.select(
        *TOURNAMENT_KEY, get(element_at("chain", -1)["exit"], 0).alias("team_id")
    )
    cutoffs = first_unpaired.join(standings, ENTRANT_KEY).select(
        *TOURNAMENT_KEY, col("standing").alias("stuck")
    )
    pairs = selected_runs.select(
        *TOURNAMENT_KEY, inline("pairs"), lit(False).alias("rematch")
    ).join(standings, ENTRANT_KEY)
    pairs_with_cutoff = pairs.join(
        large_groups.to_every_task(cutoffs), TOURNAMENT_KEY, "left"
    )
    confirmed_pairs = materialize(
        pairs_with_cutoff.where(
            isnull("stuck") | (col("standing") < col("stuck"))
        ).drop("stuck")
    )

    paired_teams = confirmed_pairs.select(
        *TOURNAMENT_KEY, explode(array("team_id", "opponent_id")).alias("team_id")
    )
    remaining_pairs = (
        _seat_in_order(entrants.join(paired_teams, ENTRANT_KEY, "left_anti"))
        .drop("tabl")
        .join(standings, ENTRANT_KEY)
    )
    pairings = materialize(
        confirmed_pairs.unionByName(remaining_pairs).withColumnRenamed(
            "standing", "seq"
        )
    )
    numbered = transform_ordered_log(
        pairings,
        TOURNAMENT_KEY,
        lambda df: with_running_sums(df, TOURNAMENT_KEY, tabl=lit(1)),
        unique=True,
    )
    return numbered.withColumn("tabl", col("tabl").cast("int")).drop("seq")


def _compute_candidate_runs(entrants: DataFrame, num_partitions: int) -> DataFrame:
    """Compute each range's ``pairs`` and ``exit`` queue for every ``entry`` queue the previous range can produce.

    The initial candidates are an empty queue and one holding a placeholder team that nobody has played. The exit
    queue rarely depends on exactly which teams were waiting, so the second pass usually finds no new exits.
    """
    partitioned = entrants.repartitionByRange(
        max(num_partitions, 1), *TOURNAMENT_KEY, "standing"
    )
    teams = sort_array(collect_list(struct("standing", "team_id", "met"))).alias(
        "teams"
    )
    ranges = materialize(
        partitioned.withColumn("part", spark_partition_id())
        .groupBy(_RANGE_KEY)
        .agg(teams)
    )
    arrivals = transform("teams", lambda team: team.dropFields("standing"))
    run = udf(pair_arrivals, _RUN_SCHEMA, useArrow=True)("entry", arrivals)

    initial_queues = array(array(), array(lit(None))).cast("array<array<long>>")
    pending_entries = ranges.select(*_RANGE_KEY, explode(initial_queues).alias("entry"))
    runs = None
    while runs is None or not pending_entries.isEmpty():
        new_runs = (
            force_shuffle_join(ranges)
            .join(pending_entries, _RANGE_KEY)
            .select(*_RANGE_KEY, "entry", run.alias("run"))
        )
        new_runs = materialize(new_runs.select(*_RANGE_KEY, "entry", "run.*"))
        runs = new_runs if runs is None else runs.union(new_runs)
        next_entries = new_runs.select(
            *TOURNAMENT_KEY, (col("part") + 1).alias("part"), col("exit").alias("entry")
        )
        pending_entries = next_entries.join(
            ranges.select(_RANGE_KEY), _RANGE_KEY, "left_semi"
        ).subtract(runs.select(next_entries.columns))
    return runs


def _resolve_run_chain(runs: list[Row]) -> list[Row]:
    """For each range, select the run whose entry queue equals the previous range's exit queue."""
    runs_by_entry = {(run.part, *run.entry): run for run in runs}
    chain = []
    for partition_id in sorted({run.part for run in runs}):
        chain.append(runs_by_entry[partition_id, *(chain[-1].exit if chain else ())])
    return chain


def _seat_tournaments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entrants = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    pairings = (
        dict(
            zip(
                _PAIRINGS_SCHEMA.names,
                (tournament_id, table_number, *pairing),
                strict=True,
            )
        )
        for tournament_id, tournament_rows in groupby(entrants, itemgetter(0))
        for table_number, pairing in enumerate(
            seat_teams(row[1:] for row in tournament_rows), 1
        )
    )
    while rows := list(islice(pairings, _PAIRINGS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows, _PAIRINGS_SCHEMA)
