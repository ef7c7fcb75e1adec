"""Detect benchmark passages in a corpus with word-level multi-pattern search (Wu and Manber, 1994)."""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    greatest,
    lit,
    md5,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from teamscore.llm.columns import ascii_lower
from teamscore.llm.stored import checkpoint_table
from teamscore.llm.workers import map_text
from teamscore.llm.wu_manber import BYTES_PER_WORD, WuManber
from teamscore.sources.scratch import materialize, materialize_measuring

# A word is a run of digits, lowercase ASCII letters and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD_TRANSLATION_TABLE = bytes(
    (
        code
        if code > 127 or chr(code) in string.digits + string.ascii_lowercase
        else ord(" ")
    )
    for code in bytes(range(256)).lower()
)

# Per-worker memory budget for a benchmark shard, enough for about 60 MB of text.
SHARD_BYTES = 320 << 20

# Items with more windows are split into overlapping passages, so a single item cannot exceed the shard size.
_PASSAGE_WINDOWS = 10_000
_BYTES_PER_PASSAGE = 120


@dataclass(frozen=True, eq=False)
class _Shard:
    """A subset of benchmark ``passages`` and their item ids (``items``) that fits in each worker's memory."""

    passages: list[bytes]
    items: list[str | None]
    window_words: int

    def search(self, text: bytes) -> tuple[int, list[int], list[str]]:
        words = text.translate(_WORD_TRANSLATION_TABLE).split()
        hit_positions, matched_passages = set(), set()
        for start, length, passage_indices in self._searcher.find(words):
            hit_positions.update(range(start, start + length))
            matched_passages.update(passage_indices)
        return (
            len(words),
            sorted(hit_positions),
            sorted({self.items[index] for index in matched_passages} - {None}),
        )

    @cached_property
    def _searcher(self) -> WuManber:
        return WuManber(self.passages, self.window_words)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words`` and ``item_ids`` for every row of ``docs``.

    A *window* is an n-gram of ``window_words`` words from a benchmark item's ``text``, or the whole item if
    it is shorter. ``hit_words`` lists the zero-based positions of the document words covered by any matching
    window, and ``item_ids`` lists the distinct ``item_id`` values of those windows, as sorted strings.

    Null and empty texts have no words, and long texts are read in full. An item with a null id still matches
    but is omitted from ``item_ids``. Duplicate documents each get a row, and other columns are ignored. An
    empty corpus gives no rows, and an empty benchmark gives no matches. The benchmark is sent to the workers
    in shards that use an estimated ``shard_bytes`` of memory. A single shard needs no shuffle; each additional
    shard rescans the corpus.
    """
    return _search_shards(
        docs, struct("doc_id"), benchmark, window_words, shard_bytes
    ).select("row.*", "found.*")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop the rows in which :func:`find_contamination` finds a match, preserving all columns."""
    results = _search_shards(docs, struct("*"), benchmark, window_words, shard_bytes)
    return results.where(size("found.hit_words") == 0).select("row.*")


def _build_shard_searches(
    benchmark: DataFrame, window_words: int, shard_bytes: int
) -> Iterator[Column]:
    """Yield one search expression over ``text`` per benchmark shard. There is always at least one shard."""
    words = regexp_extract_all(ascii_lower(col("text")), lit(_WORD_PATTERN), 0)
    items = benchmark.select(col("item_id").cast("string"), words.alias("words")).where(
        size("words") > 0
    )
    starts = sequence(
        lit(1),
        greatest(size("words") - window_words + 1, lit(1)),
        lit(_PASSAGE_WINDOWS),
    )
    slices = transform(
        starts,
        lambda start: F.slice("words", start, _PASSAGE_WINDOWS + window_words - 1),
    )
    passage = array_join("words", " ").cast("binary")
    passages, metrics = materialize_measuring(
        items.select("item_id", explode(slices).alias("words"))
        .select("item_id", passage.alias("passage"), size("words").alias("words"))
        .distinct(),
        size=F.sum(
            F.length("passage") + col("words") * BYTES_PER_WORD + _BYTES_PER_PASSAGE
        ),
    )
    num_shards = math.ceil((metrics["size"] or 1) / shard_bytes)
    for shard_id in range(num_shards):
        shard_table = passages.where(
            pmod(xxhash64("passage", "item_id"), lit(num_shards)) == shard_id
        ).toArrow()
        shard = _Shard(
            shard_table["passage"].to_pylist(),
            shard_table["item_id"].to_pylist(),
            window_words,
        )
        yield map_text(
            shard.search,
            col("text"),
            "n_words long, hit_words array<int>, item_ids array<string>",
        )


def _evaluate_once(search: Column) -> Column:
    """Prevent Spark from evaluating a search twice, once in a filter on its result and once in the projection."""
    return explode(array(search))


def _search_shards(
    docs: DataFrame,
    row: Column,
    benchmark: DataFrame,
    window_words: int,
    shard_bytes: int,
) -> DataFrame:
    """Return each document's ``row`` and its matches merged across all shards (``found``)."""
    searches = _build_shard_searches(benchmark, window_words, shard_bytes)
    digest = md5(concat_ws("", "text")).alias("digest")
    first_results = docs.select(row.alias("row"), digest, next(searches).alias("found"))
    has_hits = size("more.hit_words") > 0
    extra_results = [
        materialize(
            docs.select(digest, _evaluate_once(search).alias("more")).where(has_hits)
        )
        for search in searches
    ]
    if not extra_results:
        return first_results.drop("digest")

    # Duplicate texts have identical matches, so deduplication leaves at most one entry per text and shard.
    distinct_hits = reduce(DataFrame.union, extra_results).distinct()
    hits_by_digest = checkpoint_table(
        distinct_hits.groupBy("digest").agg(collect_list("more").alias("more"))
    )

    def merge_field(name: str) -> Column:
        extra_values = coalesce(flatten(col("more")[name]), array())
        return sort_array(array_union(col("found")[name], extra_values)).alias(name)

    merged = struct("found.n_words", merge_field("hit_words"), merge_field("item_ids"))
    return hits_by_digest.attach_to(first_results, ["digest"], "left").select(
        "row", merged.alias("found")
    )
