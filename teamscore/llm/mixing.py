"""Mix data sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled once per required epoch, concatenated and split into blocks with
a fixed word count. The mix is a sequence of *slots*, one per block. A golden-ratio sequence assigns
each slot to a source, and a source's n-th slot receives its n-th block. This keeps the sources close
to their target proportions in every contiguous range of the mix, not just overall.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from teamscore.llm.columns import collection_literal, integer_divide
from teamscore.llm.prefix_sums import prefix_sums
from teamscore.llm.stored import CheckpointedTable, checkpoint_table

GOLDEN_SECTION = (math.sqrt(5) - 1) / 2

_WORD = r"[^\x20\x09-\x0D]+"
_BLANKS = r"[\x20\x09-\x0D]*"
_POINTS_PER_BIN = 4096
_COPIES_PER_BATCH = 10_000


@dataclass(frozen=True)
class MixPlan:
    """A data mixing plan that stores document ids and word offsets, but no text.

    ``pieces`` has one row per document segment within a block: its ``slot``, its ``offset`` in that
    slot, its ``epoch``, its start in the document (``first_word``) and its word count (``words``).
    """

    documents: DataFrame
    sources: CheckpointedTable
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's ``doc_id``, ``size``, its source's ``source_size`` and ``target``, and words ``taken``."""
        words_taken = self.pieces.groupBy("document", "copy").agg(
            F.sum("words").alias("taken")
        )
        joined = self.sources.attach_to(self.documents, ["source"]).join(
            words_taken, ["document", "copy"], "left"
        )
        return joined.select(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
        )

    def excerpts(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus: ``slot``, ``offset``, ``epoch``, ``doc_id``, ``source`` and ``text`` per segment.

        ``docs`` must be the rows used to plan the mix. Read the result ordered by slot and offset.
        Words keep their trailing whitespace. Each text is shuffled once, regardless of how often it is used.
        Only heavily duplicated rows have their text shuffled again, to spread their segments across tasks.
        """
        # Match the key type of ``pieces`` exactly so the join can reuse the deduplication shuffle.
        document = (
            _document_key()
            .cast(self.pieces.schema["document"].dataType)
            .alias("document")
        )
        texts = docs.select(document, "source", "text").dropDuplicates(["document"])
        pieces = collect_list(
            struct("slot", "offset", "epoch", "first_word", "words")
        ).alias("pieces")
        is_overflow = col("copy") >= _COPIES_PER_BATCH
        batch_id = integer_divide(col("copy"), _COPIES_PER_BATCH).alias("portion")

        joined = texts.join(
            self.pieces.where(~is_overflow).groupBy("document").agg(pieces), "document"
        )
        if not self.documents.where(is_overflow).isEmpty():
            replicated_texts = texts.join(
                self.documents.where(is_overflow)
                .select("document", batch_id)
                .distinct(),
                "document",
            )
            overflow_pieces = (
                self.pieces.where(is_overflow).groupBy("document", batch_id).agg(pieces)
            )
            joined = joined.unionByName(
                replicated_texts.join(
                    overflow_pieces.hint("merge"), ["document", "portion"]
                ).drop("portion")
            )

        words = regexp_extract_all("text", lit(_WORD + _BLANKS), 0)
        return (
            joined.select(
                "document.doc_id", "source", words.alias("all_words"), "pieces"
            )
            .select("doc_id", "source", "all_words", inline("pieces"))
            .withColumn(
                "text",
                array_join(
                    F.slice("all_words", col("first_word") + 1, col("words")), ""
                ),
            )
            .select("slot", "offset", "epoch", "doc_id", "source", "text")
        )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = docs.select("source", _source_key().alias("name")).distinct()
    partitioned = checkpoint_table(
        sources.repartitionByRange("name").withColumn("range", spark_partition_id())
    ).rows
    ranked = prefix_sums(partitioned, [], col("range"), [col("name")], rank=lit(1))
    return ranked.select(
        "source",
        collection_literal(list(cycle), "array<double>")[
            col("rank") % len(cycle)
        ].alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the total word count of ``docs``, given a ``weight`` for each ``source``.

    Words are split on ASCII whitespace. Each target is capped at ``max_epochs`` times its source's size, and
    the excess is redistributed to the other sources by weight. Targets are rounded to the nearest word, so a
    source's last block may be partial and its last document truncated. The mix is deterministic for a given
    input and ``seed``.

    Null is treated as a regular source. Sources without a positive weight and null or empty texts contribute
    nothing. Duplicate rows count as separate documents, and multiple weights for a source are summed. Other
    columns are ignored, and empty input produces an empty mix. There is no limit on the number or size of
    sources and texts.
    """
    documents = checkpoint_table(_measure_documents(docs)).rows
    sources = _plan_sources(documents, weights, share, max_epochs, block_words)
    pieces = _split_into_blocks(documents, sources, block_words, seed).join(
        _schedule_slots(sources), ["source", "block"]
    )
    return MixPlan(documents, sources, pieces.drop("source", "block"))


def golden_stride(num_slots: int) -> int:
    """Return a stride near the golden section of ``num_slots`` that visits every slot exactly once.

    Its multiples approximate the golden-ratio sequence on a grid of that size. Their discrepancy is bounded by
    the continued fraction terms of ``num_slots / stride``, so the nearby stride with the smallest sum is chosen.
    """

    def sum_partial_quotients(numerator: int, denominator: int) -> int:
        return (
            numerator // denominator
            + sum_partial_quotients(denominator, numerator % denominator)
            if denominator
            else 0
        )

    ideal = round(num_slots * GOLDEN_SECTION)
    coprime_strides = (
        stride
        for stride in range(max(1, ideal - 100), ideal + 101)
        if math.gcd(stride, num_slots) == 1
    )
    return min(
        coprime_strides,
        key=lambda stride: (
            sum_partial_quotients(num_slots, stride),
            abs(stride - ideal),
        ),
    )


def _source_key() -> Column:
    """Build a non-null source key that sorts the null source last."""
    return coalesce(concat(lit("0"), col("source")), lit("1"))


def _document_key() -> Column:
    """Build a document key with a content hash to distinguish rows that have duplicate or null ids."""
    return struct("doc_id", xxhash64(_source_key(), "text").alias("digest"))


def _measure_documents(docs: DataFrame) -> DataFrame:
    """Return each row's ``document``, ``source``, ``size`` in words and a ``copy`` index to distinguish duplicates."""
    word_count = zeroifnull(regexp_count("text", lit(_WORD))).cast("long")
    doc_sizes = docs.select(
        _document_key().alias("document"),
        _source_key().alias("source"),
        word_count.alias("size"),
    )
    batch_start = col("first")
    last_copy = col("count") - 1
    return (
        doc_sizes.groupBy(doc_sizes.columns)
        .count()
        .withColumn(
            "first", explode(sequence(lit(0), last_copy, lit(_COPIES_PER_BATCH)))
        )
        .select(
            *doc_sizes.columns,
            explode(
                sequence(
                    batch_start, least(batch_start + _COPIES_PER_BATCH - 1, last_copy)
                )
            ).alias("copy"),
        )
    )


def _plan_sources(
    documents: DataFrame,
    weights: DataFrame,
    share: float,
    max_epochs: int,
    block_words: int,
) -> CheckpointedTable:
    """Compute each source's ``rows``, ``source_size``, ``target``, rounded word ``quota`` and number of ``blocks``."""
    sizes = documents.groupBy("source").agg(
        count("*").alias("rows"), F.sum("size").alias("source_size")
    )
    positive_weights = weights.where(col("weight") > 0).select(
        _source_key().alias("source"), col("weight").cast("double")
    )
    weighted = sizes.join(
        positive_weights.groupBy("source").agg(F.sum("weight").alias("weight")),
        "source",
        "left",
    )
    sources = checkpoint_table(weighted.fillna({"weight": 0.0}))

    cap = col("source_size") * max_epochs
    target = least(cap, col("weight") * _words_per_weight(sources.rows, share, cap))
    quota = F.round(target).cast("long")
    num_blocks = integer_divide(quota + block_words - 1, block_words)
    return sources.select(
        "*", target.alias("target"), quota.alias("quota"), num_blocks.alias("blocks")
    )


def _words_per_weight(sources: DataFrame, share: float, cap: Column) -> float:
    """Compute words per unit of weight by water-filling, redistributing the excess of capped sources to the rest."""
    rate = 0.0
    while True:
        is_capped = cap < col("weight") * rate
        remaining_words = F.sum("source_size") * share - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_rate = sources.select(
            try_divide(remaining_words, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_rate is None or next_rate <= rate:
            return rate
        rate = next_rate


def _schedule_slots(sources: CheckpointedTable) -> DataFrame:
    """Assign each ``slot`` a ``source`` and a ``block``, which is its rank among that source's slots."""
    active_sources = sources.rows.where(col("blocks") > 0).select("source", "blocks")
    num_slots = active_sources.select(F.sum("blocks")).first()[0] or 0
    slot = col("slot")
    point = col("point")
    first_point = col("first_point")
    last_point = first_point + col("blocks") - 1

    # Each source gets a range with one point per block. Binning turns the range join into an equi-join.
    bucket = pmod(xxhash64("source"), lit(math.isqrt(sources.count) + 1))
    ranges = prefix_sums(
        active_sources, [], bucket, [col("source")], first_point=col("blocks")
    )
    bins = sequence(
        integer_divide(first_point, _POINTS_PER_BIN),
        integer_divide(last_point, _POINTS_PER_BIN),
    )
    golden_point = (
        slot.cast("decimal(19, 0)") * golden_stride(num_slots) % max(num_slots, 1)
    ).cast("long")
    assigned_slots = (
        active_sources.sparkSession.range(num_slots)
        .toDF("slot")
        .withColumns(
            {
                "point": golden_point,
                "bin": integer_divide(golden_point, _POINTS_PER_BIN),
            }
        )
        .join(ranges.withColumn("bin", explode(bins)), "bin")
        .where(point.between(first_point, last_point))
        .select("slot", "source")
    )
    return prefix_sums(
        assigned_slots,
        ["source"],
        integer_divide(slot, math.isqrt(num_slots) + 1),
        [slot],
        block=lit(1),
    )


def _split_into_blocks(
    documents: DataFrame, sources: CheckpointedTable, block_words: int, seed: int
) -> DataFrame:
    """Split each source's documents into segments, one for each ``block`` they overlap.

    A source with n rows is shuffled in about sqrt(n) buckets of sqrt(n) rows each.
    """
    quota = col("quota")
    start = col("start")
    block = col("block")
    docs_with_quota = sources.select(
        "source", "rows", "source_size", "quota"
    ).attach_to(documents, ["source"])
    epochs = sequence(lit(0), integer_divide(quota - 1, col("source_size")))
    doc_epochs = docs_with_quota.where((col("size") > 0) & (quota > 0)).withColumn(
        "epoch", explode(epochs)
    )

    shuffle_key = xxhash64(lit(seed), "epoch", "document", "copy")
    num_buckets = ceil(sqrt("rows"))
    bucket = col("epoch") * num_buckets + pmod(shuffle_key, num_buckets)
    doc_offsets = prefix_sums(
        doc_epochs,
        ["source"],
        bucket,
        [shuffle_key, col("document"), col("copy")],
        start=col("size"),
    )

    stop = least(start + col("size"), quota)
    blocks = sequence(
        integer_divide(start, block_words), integer_divide(stop - 1, block_words)
    )
    piece_start = greatest(start, block * block_words)
    piece_end = least(stop, (block + 1) * block_words)
    pieces = doc_offsets.where(start < quota).withColumn("block", explode(blocks))
    return pieces.select(
        "source",
        "block",
        (piece_start % block_words).alias("offset"),
        "document",
        "copy",
        "epoch",
        (piece_start - start).cast("int").alias("first_word"),
        (piece_end - piece_start).cast("int").alias("words"),
    )
