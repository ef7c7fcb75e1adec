"""Remove all long repeated substrings from a corpus using a distributed sparse suffix array.

Shuffling every suffix would multiply the corpus size by the substring length. Instead, only suffixes at *anchors*
are sorted, each with the bytes of the windows it represents (:mod:`teamscore.llm.anchors`). Suffixes with a unique
prefix are filtered out first, since they cannot match another. Neither optimization misses a repeated window.

Suffixes are range-partitioned by prefix into equal-sized buckets using sampled boundaries, and each bucket is sorted
with multikey quicksort. Two windows are equal if their suffixes match far enough both forwards and backwards from the
anchor; this compares bytes, never hashes. Equal suffixes can span many buckets, so frequent substrings cause no skew.
For each window that could also occur across a partition boundary, a bucket carries one representative run over to the
next pass, which compares them in the same way.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from enum import Enum, auto
from functools import partial, reduce
from itertools import accumulate, chain, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    inline,
    inline_outer,
    isnotnull,
    lit,
    sequence,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from teamscore.llm.anchors import WINDOW_RUN_TYPE, anchored_runs, get_anchor_length
from teamscore.llm.multikey_sort import SortedStrings
from teamscore.llm.stored import CheckpointedTable, checkpoint_table
from teamscore.llm.workers import map_text
from teamscore.session import add_package_to_worker_path
from teamscore.skew.joins import join_lookup, force_shuffle_join
from teamscore.sources.scratch import (
    materialize,
    materialize_measuring,
    own_scratch,
    short_lived_scratch,
)

# The spans removed from a text depend only on its bytes. The second digest is salted with the id to spread duplicates.
_TEXT_KEY = ["digest", "salted_digest"]

# Spark computes range boundaries on the driver from up to 3 million sampled keys. This keeps each key under 100 bytes.
_LEADING_BYTES = 24


class _RangeOrder(Enum):
    """Range partitioning key for each of the first three passes. Later passes only process carried-over runs."""

    LEADING_BYTES = auto()
    FORWARDS = auto()
    BACKWARDS = auto()


def remove_repeated_substrings(
    docs: DataFrame, length: int = 400, bucket_rows: int = 50_000
) -> DataFrame:
    """Remove from each ``text`` every substring of ``length`` bytes that also occurs elsewhere in the corpus.

    Each output row has the ``doc_id``, the UTF-8 text size ``n_bytes``, the maximal removed ``spans`` (each with
    a ``start`` and an exclusive ``end``) and the remaining bytes in ``kept``, which may contain partial characters.
    All occurrences are removed, so no tie-breaking is needed. Occurrences may overlap or be in the same text, but
    never span texts. Each task sorts about ``bucket_rows`` suffixes of up to ``2 * length`` bytes each.

    Null text is treated as empty, and long texts are not truncated. Each row is a separate document, even if it is
    a duplicate or its id is null or not unique. Empty input produces no rows, and other columns are ignored.
    """
    if length < 1 or bucket_rows < 4:
        raise ValueError("length must be at least 1 and bucket_rows at least 4")
    content = coalesce(col("text").cast("string"), lit("")).cast("binary")
    texts = docs.select("doc_id", content.alias("content")).withColumns(
        {
            "digest": xxhash64("content"),
            "salted_digest": xxhash64(lit(1), "doc_id", "content"),
        }
    )
    with short_lived_scratch(docs.sparkSession):
        repeated_ranges = _find_repeated_ranges(
            _find_shared_suffixes(texts, length), length, bucket_rows
        )
        with own_scratch(docs.sparkSession):
            spans = materialize(_merge_overlapping_ranges(repeated_ranges))

    texts_with_spans = _join_by_text_key(texts, spans, "left").withColumn(
        "spans", coalesce("spans", array())
    )
    size = F.length("content")
    return texts_with_spans.select(
        "doc_id",
        size.cast("long").alias("n_bytes"),
        "spans",
        _remove_spans(size).alias("kept"),
    )


def decode_trimmed_texts(trimmed: DataFrame) -> DataFrame:
    """Decode the output of :func:`remove_repeated_substrings` into ``doc_id`` and valid UTF-8 ``text``.

    Partially removed characters are dropped, so fragments on either side of a span never form a new character.
    """

    def decode(kept: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_decode_complete_characters, kept.to_pylist(), spans.to_pylist()),
            pa.string(),
        )

    add_package_to_worker_path(trimmed.sparkSession)
    return trimmed.select(
        "doc_id", arrow_udf(decode, "string")("kept", "spans").alias("text")
    )


def _decode_complete_characters(kept: bytes, spans: list[dict[str, int]]) -> str:
    cumulative_removed = accumulate(span["end"] - span["start"] for span in spans)
    boundaries = [
        0,
        *(
            span["end"] - removed
            for span, removed in zip(spans, cumulative_removed, strict=True)
        ),
        len(kept),
    ]
    return "".join(
        kept[start:end].decode(errors="ignore") for start, end in pairwise(boundaries)
    )


def _join_by_text_key(
    texts: DataFrame, lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Shuffle join on the text key. ``lookup`` rows grow with text size, so even a few may be too large to broadcast."""
    return join_lookup(texts, force_shuffle_join(lookup), _TEXT_KEY, how)


def _find_shared_suffixes(texts: DataFrame, length: int) -> CheckpointedTable:
    """Return the runs whose ``lead`` (anchor prefix) is not unique, each with the ``piece`` of text its windows cover."""
    run_array = map_text(
        partial(anchored_runs, length=length),
        col("content"),
        f"array<{WINDOW_RUN_TYPE}>",
    )
    texts = texts.where(F.length("content") >= length)
    runs = materialize(
        texts.select(*_TEXT_KEY, run_array.alias("runs")).select(
            *_TEXT_KEY, inline_outer("runs")
        )
    )
    shared_prefixes = checkpoint_table(
        runs.groupBy("lead")
        .agg(F.sum("copies").alias("copies"))
        .where("copies > 1")
        .select("lead")
    )

    # The join back to the texts restores one copy of these runs for each duplicate row.
    distinct_runs = collect_set(struct("start", "windows", "anchor", "copies")).alias(
        "runs"
    )
    candidates = (
        shared_prefixes.attach_to(runs, ["lead"], "left_semi")
        .groupBy(_TEXT_KEY)
        .agg(distinct_runs)
    )

    def with_piece(run: Column) -> Column:
        piece = substring("content", run.start + 1, run.windows + (length - 1))
        return run.withField("piece", piece).dropFields("windows")

    return checkpoint_table(
        _join_by_text_key(texts, candidates).select(
            *_TEXT_KEY, inline(transform("runs", with_piece))
        )
    )


def _find_repeated_ranges(
    suffixes: CheckpointedTable, length: int, bucket_rows: int
) -> DataFrame:
    """Return the byte ranges (``first`` to ``end``) covered by repeated windows. Ranges may overlap.

    Carried-over runs share their leading bytes, so they are range-partitioned next by all bytes from the anchor on,
    then by the bytes before it. Runs that still remain are exploded into single windows, of which each bucket
    carries over at most two.
    """
    repeated_ranges = []
    for pass_index, order in enumerate(
        chain(_RangeOrder, repeat(_RangeOrder.FORWARDS))
    ):
        if pass_index == len(_RangeOrder) and suffixes.count > bucket_rows:
            suffixes = checkpoint_table(_explode_windows(suffixes.rows, length))
        num_partitions = math.ceil(suffixes.count / bucket_rows)
        buckets = (
            _range_partition_runs(suffixes.rows, num_partitions, length, order)
            if num_partitions > 1
            else suffixes.rows.coalesce(1)
        )

        compare = partial(_compare_bucket, length=length, order=order)
        schema = suffixes.rows.withColumns(
            {"first": lit(None).cast("int"), "end": lit(None).cast("int")}
        ).schema
        compared, metrics = materialize_measuring(
            buckets.mapInArrow(compare, schema.toNullable()), rows=count("piece")
        )
        repeated_ranges.append(
            compared.where(isnotnull("first")).select(*_TEXT_KEY, "first", "end")
        )
        if num_partitions <= 1:
            return reduce(DataFrame.union, repeated_ranges)
        suffixes = CheckpointedTable(
            compared.where(isnotnull("piece")).drop("first", "end"), metrics["rows"]
        )


def _range_partition_runs(
    runs: DataFrame, num_partitions: int, length: int, order: _RangeOrder
) -> DataFrame:
    """Range-partition runs on sampled boundaries, breaking ties by location so equal suffixes can span partitions."""
    piece = col("piece")
    anchor = col("anchor")
    location_cols = [*_TEXT_KEY, "start"]
    if order is _RangeOrder.LEADING_BYTES:
        # Co-locate identical pieces so each bucket carries few of them over.
        prefix = substring(piece, anchor + 1, _leading_bytes(length))
        return runs.repartitionByRange(
            num_partitions, prefix, xxhash64(piece), xxhash64(*location_cols)
        )
    if order is _RangeOrder.FORWARDS:
        return runs.repartitionByRange(
            num_partitions, substr(piece, anchor + 1), *location_cols
        )
    backward_key = _reverse_bytes(
        substring(piece, 1, anchor + get_anchor_length(length))
    )
    return (
        runs.withColumn("behind", backward_key)
        .repartitionByRange(num_partitions, "behind", *location_cols)
        .drop("behind")
    )


def _leading_bytes(length: int) -> int:
    """Return the partitioning prefix length, capped at the anchor length so it fits inside every window of a run."""
    return min(_LEADING_BYTES, get_anchor_length(length))


def _compare_bucket(
    batches: Iterator[pa.RecordBatch], length: int, order: _RangeOrder
) -> Iterator[pa.RecordBatch]:
    """Yield runs with a repeated window and runs to carry over to the next pass. Only the latter keep their ``piece``."""
    if not (input_batches := list(batches)):
        return
    runs = pa.Table.from_batches(input_batches)
    anchor_length = get_anchor_length(length)
    start, anchor, copies = (
        runs[name].to_numpy() for name in ("start", "anchor", "copies")
    )
    num_windows = pc.binary_length(runs["piece"]).to_numpy() - (length - 1)
    pieces = list(zip(runs["piece"].to_pylist(), anchor.tolist(), strict=True))
    forward_sorted = SortedStrings(
        (piece[anchor_pos:] for piece, anchor_pos in pieces), length
    )
    backward_sorted = SortedStrings(
        (piece[anchor_pos + anchor_length - 1 :: -1] for piece, anchor_pos in pieces),
        length,
    )

    # All windows in a run overlap, so the first and last repeated windows cover everything between them.
    first = np.where(copies > 1, 0, length)
    last = np.where(copies > 1, num_windows * copies - 1, -1)
    carry_over = np.zeros(len(runs), bool)
    prefix_ranks = forward_sorted.classes(_leading_bytes(length))
    for anchor_offset in range(anchor.max() + 1):
        run_indices = np.flatnonzero(
            (anchor_offset <= anchor) & (anchor - anchor_offset < num_windows)
        )
        forward_ranks = forward_sorted.classes(length - anchor_offset)
        backward_ranks = backward_sorted.classes(anchor_length + anchor_offset)
        window_keys = (
            forward_ranks[run_indices] * (len(runs) + 1) + backward_ranks[run_indices]
        )
        _, representatives, group_ids, counts = np.unique(
            window_keys, return_index=True, return_inverse=True, return_counts=True
        )

        repeated = run_indices[counts[group_ids] > 1]
        first[repeated] = np.minimum(first[repeated], anchor[repeated] - anchor_offset)
        last[repeated] = np.maximum(last[repeated], anchor[repeated] - anchor_offset)
        ranks = {
            _RangeOrder.LEADING_BYTES: prefix_ranks,
            _RangeOrder.FORWARDS: forward_ranks,
            _RangeOrder.BACKWARDS: backward_ranks,
        }[order]
        representatives = run_indices[representatives]
        carry_over[
            representatives[
                (ranks[representatives] == 1) | (ranks[representatives] == ranks.max())
            ]
        ] = True

    result = {name: runs[name] for name in runs.column_names} | {
        "piece": pc.if_else(carry_over, runs["piece"], None),
        "first": pa.array(start + first, pa.int32(), mask=last < 0),
        "end": pa.array(start + last + length, pa.int32(), mask=last < 0),
    }
    yield from pa.table(result).filter(carry_over | (last >= 0)).to_batches()


def _reverse_bytes(piece: Column) -> Column:
    def reverse(pieces: pa.Array) -> pa.Array:
        return pc.binary_reverse(pieces)

    return arrow_udf(reverse, "binary")(piece)


def _explode_windows(runs: DataFrame, length: int) -> DataFrame:
    """Explode runs into single-window runs, each anchored at its start."""
    shift = col("shift")
    return runs.withColumn(
        "shift", explode(sequence(lit(0), F.length("piece") - length))
    ).select(
        *_TEXT_KEY,
        (col("start") + shift).alias("start"),
        lit(0).alias("anchor"),
        lit(1).alias("copies"),
        substring("piece", shift + 1, length).alias("piece"),
    )


def _merge_overlapping_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent ranges into maximal spans.

    Starts and ends are sorted independently. A new span begins wherever a start exceeds the previous end.
    """
    starts, ends = col("starts"), col("ends")
    span_starts = F.filter(
        starts, lambda start, index: coalesce(start > get(ends, index - 1), lit(True))
    )
    span_ends = F.filter(
        ends, lambda end, index: coalesce(get(starts, index + 1) > end, lit(True))
    )
    spans = zip_with(
        span_starts,
        span_ends,
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    return (
        ranges.groupBy(_TEXT_KEY)
        .agg(collect_set(struct("first", "end")).alias("ranges"))
        .select(
            *_TEXT_KEY,
            sort_array("ranges.first").alias("starts"),
            sort_array("ranges.end").alias("ends"),
        )
        .select(*_TEXT_KEY, spans.alias("spans"))
    )


def _remove_spans(size: Column) -> Column:
    starts = array_prepend("spans.end", 0)
    ends = array_append("spans.start", size)
    parts = zip_with(
        starts, ends, lambda start, end: substring("content", start + 1, end - start)
    )
    # array_join only accepts strings. Casting to string and back preserves the bytes.
    return array_join(parts.cast("array<string>"), "").cast("binary")
