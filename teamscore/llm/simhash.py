"""Near-duplicate detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints within Hamming distance ``radius`` share a *variant* halfway between them. Each distinct
fingerprint emits its variants within half the radius, and shuffling by variant co-locates similar
fingerprints. The number of fingerprints that can produce a given variant is bounded, so the shuffle has
no hot keys and the work scales linearly with the number of fingerprints.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import combinations, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from teamscore.llm.columns import collection_literal
from teamscore.llm.components import connected_components, label_components
from teamscore.llm.stored import CheckpointedTable, checkpoint_table
from teamscore.llm.workers import map_text

HASH_SEED = 42
_SHINGLES_PER_BATCH = 60_000
_ANCHORS_PER_TASK = 1_000_000


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit fingerprint as a long, with the bits that are set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and ASCII letters are lowercased. Every occurrence of a shingle counts.
    A text with fewer than ``shingle_words`` words is a single shingle. Returns 0 if the text is null or has no words.
    """
    return map_text(partial(_compute_fingerprint, shingle_words), text, "long")


def group_by_simhash(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Fingerprints within Hamming distance ``radius`` are linked, and ``component_id`` is the smallest id in the
    connected component. Texts without words share a group. Duplicate rows are preserved. Null ids are skipped
    when taking the minimum, so ``component_id`` is null only if every id in the group is null. Long texts are
    not truncated, other columns are ignored, and empty input produces no rows.
    """
    grouped = _assign_groups(docs, col("doc_id"), shingle_words, radius)
    return grouped.select("member", "node", "leader").toDF(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by :func:`group_by_simhash`.

    The row with the smallest id is kept, with nulls sorted last. Ties are broken by a hash of the
    text, and arbitrarily if both the id and the hash are equal.
    """
    member_key = struct(
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        xxhash64("text").alias("digest"),
    )
    grouped = _assign_groups(docs, member_key, shingle_words, radius)
    member_counts = grouped.groupBy(
        "member", col("member").eqNullSafe(col("leader")).alias("leads")
    ).count()
    duplicate_keys = checkpoint_table(
        member_counts.where(~col("leads") | (col("count") > 1)).drop("count")
    )

    flagged = duplicate_keys.attach_to(
        docs.select(member_key.alias("member"), struct("*").alias("row")),
        ["member"],
        "left",
    )
    deduplicated = flagged.where(col("leads").isNull())
    if not duplicate_keys.rows.where("leads").isEmpty():
        deduplicated = deduplicated.unionByName(
            flagged.where("leads").dropDuplicates(["member"])
        )
    return deduplicated.select("row.*")


def find_hamming_links(fingerprints: CheckpointedTable, radius: int) -> DataFrame:
    """Return verified edges that connect all distinct fingerprints in ``node`` within ``radius`` of each other.

    Fingerprints within half the radius of a variant are all within ``radius`` of each other. Linking them to the
    smallest one, the variant's *anchor*, yields the same connected components as linking every pair.
    With an odd radius, one side must flip an extra bit. One of the two fingerprints always has most of the
    differing bits set, so at that extra distance only the variants that clear bits are needed.
    """
    half_radius = radius // 2
    node = col("node")
    flip_mask = col("flips")
    variant = col("variant")
    anchor = col("anchor")
    shuffle_partitions = int(
        fingerprints.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(
        shuffle_partitions,
        math.ceil(
            fingerprints.count
            * len(_generate_bit_masks(half_radius))
            / _ANCHORS_PER_TASK
        ),
    )
    partitioned = fingerprints.rows.select("node").repartition(num_partitions, "node")

    def generate_variants(max_flips: int) -> DataFrame:
        exploded = partitioned.select(
            "node",
            explode(
                collection_literal(_generate_bit_masks(max_flips), "array<long>")
            ).alias("flips"),
        )
        pruned = exploded.where(
            (bit_count(flip_mask) <= half_radius)
            | (node.bitwiseAND(flip_mask) == flip_mask)
        )
        return pruned.select(
            node.bitwiseXOR(flip_mask).alias("variant"), "node"
        ).repartition(num_partitions, "variant")

    anchors = (
        generate_variants(half_radius)
        .groupBy("variant")
        .agg(F.min("node").alias("anchor"))
    )
    # Pairs closer than the full radius already match within half the radius, so skip them for variants beyond it.
    min_distance = when(
        bit_count(node.bitwiseXOR(variant)) > half_radius, radius
    ).otherwise(1)
    candidates = generate_variants(radius - half_radius).join(
        anchors.hint("shuffle_hash"), "variant"
    )
    return candidates.where(
        bit_count(node.bitwiseXOR(anchor)).between(min_distance, radius)
    ).select("node", "anchor")


def _assign_groups(
    docs: DataFrame, member_key: Column, shingle_words: int, radius: int
) -> DataFrame:
    """Return each row's key as ``member``, its fingerprint as ``node`` and its group's smallest key as ``leader``."""
    fingerprints = checkpoint_table(
        docs.select(
            member_key.alias("member"),
            simhash(col("text"), shingle_words).alias("node"),
        )
    ).rows
    nodes = checkpoint_table(
        fingerprints.groupBy("node").agg(
            F.min("member").alias("first"), F.count("*").alias("copies")
        )
    )
    groups = label_components(
        nodes.rows, connected_components(find_hamming_links(nodes, radius))
    )
    labeled = groups.select("node", "leader").attach_to(fingerprints, ["node"], "left")
    return labeled.withColumn("leader", coalesce("leader", "member"))


def _generate_bit_masks(max_bits: int) -> list[int]:
    """Return every signed 64-bit integer with at most ``max_bits`` bits set."""
    bits = [1 << position for position in range(63)] + [-(1 << 63)]
    return [
        sum(subset)
        for count in range(max_bits + 1)
        for subset in combinations(bits, count)
    ]


def _compute_fingerprint(shingle_words: int, text: bytes) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLES_PER_BATCH):
        shifted_words = [
            words[start + offset : start + offset + _SHINGLES_PER_BATCH]
            for offset in range(width)
        ]
        hashes = np.fromiter(
            map(
                xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
            ),
            np.uint64,
        )
        bit_counts += (
            np.unpackbits(hashes.astype(">u8").view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )
