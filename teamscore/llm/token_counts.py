"""Corpus token counts computed from an exact histogram of tokenized document lengths."""

from __future__ import annotations

import base64
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, lit, sqrt, when

from teamscore.llm.columns import collection_literal
from teamscore.llm.prefix_sums import prefix_sums
from teamscore.llm.workers import map_text
from teamscore.sources.scratch import materialize_measuring

# The pre-tokenization pattern that public byte-level BPE vocabularies apply before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The pre-tokenizer overflows its stack on about a million consecutive whitespace characters. SPLIT_PATTERN treats
# a run of Unicode whitespace as one piece (minus its last character if anything follows), so long runs can safely
# be split out first.
_WHITESPACE_PATTERN = r"[\t-\r \x85\xa0  -     　]"
_LONG_WHITESPACE_THRESHOLD = 10_000
_LONG_WHITESPACE_PATTERN = re.compile(
    rf"({_WHITESPACE_PATTERN}(?<!{_WHITESPACE_PATTERN}{{2}}){_WHITESPACE_PATTERN}{{{_LONG_WHITESPACE_THRESHOLD},}})(?={_WHITESPACE_PATTERN}|\Z)"
)


@dataclass(frozen=True, eq=False)
class BytePairTokenizer:
    """A byte-level BPE tokenizer. It is serialized with the job, so executors do not need the vocabulary file."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> BytePairTokenizer:
        """Read a rank file with a base64 token and its rank on each line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def length(self, text: Column) -> Column:
        """Count the tokens in the full text, or return 0 for null. Special tokens are encoded as ordinary text."""
        return map_text(self._count, text, "long")

    def _count(self, text_bytes: bytes) -> int:
        text = text_bytes.decode(errors="replace")
        parts = (
            _LONG_WHITESPACE_PATTERN.split(text)
            if len(text) > _LONG_WHITESPACE_THRESHOLD and self.pattern == SPLIT_PATTERN
            else [text]
        )
        return sum(
            len(
                (self._for_pieces if index % 2 else self._for_texts).encode_ordinary(
                    part
                )
            )
            for index, part in enumerate(parts)
        )

    @cached_property
    def _for_texts(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "texts", pat_str=self.pattern, mergeable_ranks=self.ranks, special_tokens={}
        )

    @cached_property
    def _for_pieces(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "pieces", pat_str="(?s).+", mergeable_ranks=self.ranks, special_tokens={}
        )


def length_histogram(docs_df: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Count the ``documents`` of each length ``n_tokens``. Null and empty texts have length 0.

    Texts are tokenized the same way regardless of size. Duplicate rows are counted separately, other columns
    are ignored, and empty input returns no rows.
    """
    lengths_df = docs_df.select(tokenizer.length(col("text")).alias("n_tokens"))
    return lengths_df.groupBy("n_tokens").agg(count("*").alias("documents"))


def length_profile(histogram_df: DataFrame) -> DataFrame:
    """Add truncation statistics to a histogram, treating each length as a context limit.

    ``longer_documents`` and ``longer_tokens`` are suffix sums over all greater lengths. ``quantile`` is
    the fraction of documents within the limit, and ``truncated_tokens`` is the total token count after truncation.
    ``total_documents`` and ``total_tokens`` are the same in every row. Empty input returns no rows.
    """
    length = col("n_tokens")
    doc_count = col("documents")
    materialized_df, totals = materialize_measuring(
        histogram_df, documents=F.sum(doc_count), tokens=F.sum(length * doc_count)
    )
    total_documents, total_tokens = (
        lit(totals[name]).cast("long") for name in ("documents", "tokens")
    )
    suffix_sums_df = prefix_sums(
        materialized_df,
        [],
        -floor(sqrt(length)),
        [-length],
        longer_documents=doc_count,
        longer_tokens=length * doc_count,
    )
    return suffix_sums_df.select(
        "*",
        ((total_documents - col("longer_documents")) / total_documents).alias(
            "quantile"
        ),
        (total_tokens - col("longer_tokens") + length * col("longer_documents")).alias(
            "truncated_tokens"
        ),
        total_documents.alias("total_documents"),
        total_tokens.alias("total_tokens"),
    )


def length_quantiles(
    profile_df: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """For each ``share``, return the smallest ``n_tokens`` that covers at least that fraction of documents."""
    exploded_df = profile_df.withColumn(
        "share", explode(collection_literal(list(probabilities), "array<double>"))
    )
    return (
        exploded_df.where(col("quantile") >= col("share"))
        .groupBy("share")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def truncated_totals(profile_df: DataFrame, limits: Sequence[int]) -> DataFrame:
    """For each ``context_limit``, count ``longer_documents`` and the ``truncated_tokens`` left after truncation."""
    limit = col("context_limit")
    length = col("n_tokens")
    doc_count = col("documents")

    def sum_above_limit(suffix_sum: Column) -> Column:
        return F.max(when(length > limit, suffix_sum).otherwise(0))

    longer_documents = sum_above_limit(col("longer_documents") + doc_count)
    retained_tokens = (
        F.max("total_tokens")
        - sum_above_limit(col("longer_tokens") + length * doc_count)
        + limit * longer_documents
    )
    exploded_df = profile_df.withColumn(
        "context_limit", explode(collection_literal(list(limits), "array<long>"))
    )
    return exploded_df.groupBy(limit).agg(
        longer_documents.alias("longer_documents"),
        retained_tokens.alias("truncated_tokens"),
    )
