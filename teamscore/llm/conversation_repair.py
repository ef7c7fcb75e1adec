"""Detect faults in chat conversations and repair their structure with minimum-cost edits.

Each conversation is shuffled once and edited by the dynamic program in :mod:`teamscore.llm.turn_edits`.
A conversation with too many turns or too much text for one task is split into chunks. Each chunk reports the
cost of its routes from entry state to exit state, the best sequence of routes is chosen from those summaries,
and the chunks are then edited in parallel. Chunking does not change the resulting edits.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import pairwise
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    floor,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    sha2,
    shiftleft,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    unhex,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from teamscore.llm import turn_edits
from teamscore.llm.turn_edits import (
    BLANK,
    DELETE,
    DUPLICATE,
    END,
    FAULTS,
    INSERT,
    KEEP,
    NEXT_ROLE,
    START,
    TRUNCATED,
)
from teamscore.session import add_package_to_worker_path
from teamscore.skew.groups import find_large_groups, group_rows
from teamscore.skew.joins import force_shuffle_join
from teamscore.sources.scratch import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_ROUTE_TYPE = "struct<entry: string, exit: string, cost: long, rank: int>"
_TURN_TYPE = "struct<turn: long, role: string, text: string>"
_REPAIR_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in COUNT_COLUMNS),
        "audit string",
        f"turns array<{_TURN_TYPE}>",
    ]
)
_CHUNK_KEY = ["conversation", "part"]

# When sizing a group, a turn counts as one extra row per this many bytes. By default a chunk is about 25 MB.
BYTES_PER_ROW = 256

Turn = dict[str, Any]


def repair_conversations(df: DataFrame) -> DataFrame:
    """Diagnose and repair conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each output row has the ``conv_id``; ``gaps``, the count of turn numbers missing between the first and last;
    counts of ``blank``, ``duplicate`` and ``truncated`` turns, each turn counted under its first fault; the
    count of ``illegal`` role transitions; the repair ``cost``; the ``audit`` string, one letter per edit (Keep,
    Rerole, Delete or Insert); and the repaired ``turns``, where inserted turns have a null number. Ties between
    minimum-cost repairs go to the lexicographically smallest audit string.

    A conversation exceeding ``spark.teamscore.maxGroupRows``, where a long turn counts as several rows, is ``split``
    across several output rows. To combine them, sum the counts and concatenate audits and turns in ``part`` order.

    A null role or text is treated as a single space, and long texts are read in full. Turns are sorted by
    number, nulls first, then by role and text. A repeated row is a duplicate turn, and null ids form one
    conversation. Empty input gives an empty result, and other columns are ignored.
    """
    add_package_to_worker_path(df.sparkSession)
    role, text = (
        coalesce(col(name).cast("string"), lit(" ")).alias(name)
        for name in ("role", "text")
    )
    turns = df.select(
        struct("conv_id").alias("conversation"), col("turn").cast("long"), role, text
    )
    large = find_large_groups(
        turns.select("conversation", explode(sequence(lit(1), _estimate_turn_size()))),
        ["conversation"],
    )

    unsplit = (
        (turns if large is None else large.outside(turns))
        .groupBy("conversation")
        .agg(_collect_sorted_turns())
    )
    single_chunk_cols = {
        "part": lit(0).cast("long"),
        "entry": lit(START),
        "exit": lit(END),
    }
    repaired = _repair_chunks(unsplit.withColumns(single_chunk_cols), split=False)
    if large is None:
        return repaired
    return repaired.union(
        _repair_chunks(
            _with_routes(_split_into_chunks(large.inside(turns), large.rows)),
            split=True,
        )
    )


def explode_repaired_turns(repairs: DataFrame) -> DataFrame:
    """Explode the output of :func:`repair_conversations` into rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are renumbered consecutively from 0. ``original_turn`` is null for inserted turns, and a conversation
    whose turns were all deleted has no rows. For a split conversation, only the chunk sizes go to a single task.
    """
    chunks = materialize(
        repairs.select(
            struct("conv_id").alias("conversation"), "part", "split", "turns"
        )
    )
    preceding = (
        Window.partitionBy("conversation")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = chunks.where("split").select(
        *_CHUNK_KEY, F.sum(size("turns")).over(preceding).alias("first")
    )
    joined = (
        chunks.where("split")
        .join(offsets, _CHUNK_KEY)
        .unionByName(chunks.where("NOT split"), allowMissingColumns=True)
    )
    return joined.select(
        "conversation.conv_id", "first", posexplode("turns").alias("place", "said")
    ).select(
        "conv_id",
        (zeroifnull("first") + col("place")).alias("turn"),
        "said.role",
        "said.text",
        col("said.turn").alias("original_turn"),
    )


def _estimate_turn_size() -> Column:
    return 1 + floor((octet_length("role") + octet_length("text")) / BYTES_PER_ROW)


def _collect_sorted_turns() -> Column:
    return sort_array(collect_list(struct("turn", "role", "text"))).alias("turns")


def _repair_chunks(chunks: DataFrame, split: bool) -> DataFrame:
    repair = _map_values(
        _repair_chunk, struct(chunks.drop(*_CHUNK_KEY).columns), _REPAIR_SCHEMA
    )
    repaired = chunks.select("conversation.conv_id", "part", repair.alias("repair"))
    return repaired.select("conv_id", "repair.*", lit(split).alias("split"), "part")


def _split_into_chunks(turns: DataFrame, total_size: int) -> DataFrame:
    """Split long conversations into chunks of ``turns``, with the indices of turns ``seen`` in an earlier chunk."""
    # A materialized row id lets identical rows span partitions and keeps the split deterministic on task retry.
    numbered = materialize(turns.withColumn("number", monotonically_increasing_id()))
    max_rows = group_rows(turns.sparkSession)
    sort_cols = numbered.columns
    num_partitions = math.ceil(total_size / max_rows)
    partitioned = numbered.repartitionByRange(num_partitions, *sort_cols).withColumn(
        "range", spark_partition_id()
    )

    # Range partitions are balanced by turn count, so those with long turns are split further by size.
    preceding = (
        Window.partitionBy("conversation", "range")
        .orderBy(sort_cols[1:])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunked = partitioned.withColumn(
        "cut",
        floor(zeroifnull(F.sum(_estimate_turn_size()).over(preceding)) / max_rows),
    )
    chunk_id = (shiftleft(col("range").cast("long"), 32) + col("cut")).alias("part")
    grouped = chunked.groupBy("conversation", "range", "cut").agg(
        _collect_sorted_turns()
    )
    chunks = _checkpoint_chunks(grouped.select("conversation", chunk_id, "turns"))

    digests = transform(
        "turns", lambda turn: unhex(sha2(concat(sha2(turn.role, 256), turn.text), 256))
    )
    duplicates = (
        chunks.select(*_CHUNK_KEY, posexplode(digests).alias("place", "digest"))
        .groupBy(*_CHUNK_KEY, "digest")
        .agg(F.min("place").alias("place"))
        .withColumn(
            "first_part",
            F.min("part").over(Window.partitionBy("conversation", "digest")),
        )
        .where(col("part") > col("first_part"))
        .groupBy(_CHUNK_KEY)
        .agg(collect_list("place").alias("seen"))
    )
    return _checkpoint_chunks(
        chunks.join(force_shuffle_join(duplicates), _CHUNK_KEY, "left")
    )


def _checkpoint_chunks(chunks: DataFrame) -> DataFrame:
    """Materialize one chunk per file, because readers load thousands of rows from a file at once."""
    return materialize(chunks, maxRecordsPerFile=1)


def _with_routes(chunks: DataFrame) -> DataFrame:
    """Add each chunk's ``entry`` and ``exit`` state and preceding turn (``before``), using per-chunk summaries."""
    routes = _map_values(
        _find_chunk_routes, struct("turns", "seen"), f"array<{_ROUTE_TYPE}>"
    ).alias("routes")
    summaries = chunks.select(
        *_CHUNK_KEY, routes, element_at("turns", -1).dropFields("text").alias("last")
    )
    chains = summaries.groupBy("conversation").agg(
        sort_array(collect_list(struct("part", "routes", "last")))
    )
    best_routes = _map_values(
        _select_chunk_routes, col("chain.routes"), f"array<{_ROUTE_TYPE}>"
    )

    def annotate_route(route: Column, index: Column) -> Column:
        chunk_id = get("chain", index)["part"]
        prev_turn = get("chain", index - 1)["last"]
        return (
            route.dropFields("cost", "rank")
            .withField("part", chunk_id)
            .withField("before", prev_turn)
        )

    selected = chains.toDF("conversation", "chain").withColumn("taken", best_routes)
    return chunks.join(
        force_shuffle_join(
            selected.select("conversation", inline(transform("taken", annotate_route)))
        ),
        _CHUNK_KEY,
    )


def _map_values(func: Callable[[Any], Any], column: Column, return_type: str) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(values: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in values], arrow_type)

    return arrow_udf(apply, return_type)(column)


def _diagnose_chunk(stretch: dict[str, Any]) -> list[tuple[str, str | None]]:
    """Return each turn's role initial and its first fault, if any."""
    messages = [(turn["role"], turn["text"]) for turn in stretch["turns"]]
    seen = {messages[index] for index in stretch.get("seen") or ()}
    diagnosis = []
    for role, text in messages:
        last_char = text.rstrip(WHITE_SPACE)[-1:]
        if not last_char:
            fault = BLANK
        elif (role, text) in seen:
            fault = DUPLICATE
        else:
            fault = None if last_char in SENTENCE_ENDS else TRUNCATED
        seen.add((role, text))
        diagnosis.append((role[:1], fault))
    return diagnosis


def _find_chunk_routes(stretch: dict[str, Any]) -> list[turn_edits.Route]:
    return turn_edits.find_routes(_diagnose_chunk(stretch))


def _select_chunk_routes(chain: list[list[dict[str, Any]]]) -> list[turn_edits.Route]:
    return turn_edits.select_best_routes(
        [[turn_edits.Route(**route) for route in routes] for routes in chain]
    )


def _repair_chunk(stretch: dict[str, Any]) -> dict[str, Any]:
    diagnosis = _diagnose_chunk(stretch)
    cost, path = turn_edits.find_best_paths(diagnosis, stretch["entry"])[
        stretch["exit"]
    ]
    edits = bytes(path.symbols())

    turn_pairs = list(
        pairwise(filter(None, [stretch.get("before"), *stretch["turns"]]))
    )
    gaps = sum(
        max(turn["turn"] - prev["turn"] - 1, 0)
        for prev, turn in turn_pairs
        if prev["turn"] is not None
    )
    return {
        "gaps": gaps if gaps < 1 << 63 else None,
        **{name: sum(fault == name for _, fault in diagnosis) for name in FAULTS},
        "illegal": sum(
            prev["role"][:1] + turn["role"][:1] not in VALID_ROLE_TRANSITIONS
            for prev, turn in turn_pairs
        ),
        "cost": cost,
        "audit": edits.decode(),
        "turns": _apply_edits(stretch["turns"], edits, stretch["entry"]),
    }


def _apply_edits(turns: list[Turn], edits: bytes, state: str) -> list[Turn]:
    turn_iter, edited = iter(turns), []
    for edit in edits:
        turn = {"turn": None, "text": ""} if edit == INSERT else next(turn_iter)
        if edit != DELETE:
            edited.append(turn if edit == KEEP else turn | {"role": NEXT_ROLE[state]})
            state = edited[-1]["role"][0]
    return edited
