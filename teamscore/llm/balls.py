"""Link large clusters of near-duplicate vectors without pairwise comparisons.

A *ball* contains the directions within half the threshold angle of a centroid. By the triangle inequality,
any two members meet the similarity threshold, so one cosine similarity per member verifies all pairs.
Centroids are the mean directions of the densest lattice cells.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from teamscore.llm.lattice import LatticeHash
from teamscore.llm.stored import checkpoint_table
from teamscore.llm.vectors import cell_codes, map_unit_vectors, normalize_rows

NO_BALL = -1

# Safety margin well above cosine rounding error, so no pair of members falls exactly on the threshold.
_EPSILON = 1e-9


@dataclass(frozen=True, eq=False)
class Balls:
    """Matrices of unit ``centres`` by dimension. Membership requires a similarity of at least ``least_cosine``."""

    centres: dict[int, np.ndarray]
    least_cosine: float

    def number(self, vector: Column) -> Column:
        """Return the index of the first same-dimension ball containing a finite, non-zero vector, or :data:`NO_BALL`."""
        return map_unit_vectors(
            lambda unit_vectors: self.first_holding(unit_vectors)[:, None], vector, 1
        )[0]

    def first_holding(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the index of the first ball containing each row of ``unit_vectors``, or :data:`NO_BALL`."""
        if unit_vectors.shape[1] not in self.centres:
            return np.full(len(unit_vectors), NO_BALL)
        is_member = (
            unit_vectors @ self.centres[unit_vectors.shape[1]].T >= self.least_cosine
        )
        return np.where(is_member.any(axis=1), is_member.argmax(axis=1), NO_BALL)


def find_balls(
    nodes: DataFrame, hasher: LatticeHash, crowded_from: int, max_balls: int
) -> Balls:
    """Build balls around the top ``max_balls`` cells of one hash table that have more than ``crowded_from`` vectors.

    A cluster can span neighbouring cells, so a cell is skipped if its centroid is inside a denser cell's ball.
    """
    balls = Balls({}, math.sqrt((1 + hasher.threshold) / 2) + _EPSILON)
    cell_code = cell_codes(col("embedding"), replace(hasher, tables=1))[0]
    cells = nodes.select(
        xxhash64("label", size("embedding"), cell_code).alias("cell"), "embedding"
    )
    dense_cells = cells.groupBy("cell").count().where(col("count") > crowded_from)
    top_cells = [
        row.cell for row in dense_cells.orderBy(desc("count"), "cell").take(max_balls)
    ]
    if not top_cells:
        return balls

    partials = cells.where(col("cell").isin(top_cells)).mapInArrow(
        _sum_unit_vectors, "cell long, total array<double>"
    )
    dim_sums = (
        partials.select("cell", posexplode("total"))
        .groupBy("cell", "pos")
        .agg(F.sum("col").alias("total"))
    )
    totals = dict(
        dim_sums.groupBy("cell")
        .agg(sort_array(collect_list(struct("pos", "total"))).total)
        .collect()
    )
    for cell in top_cells:
        centroid = np.array([totals[cell]]) / (np.linalg.norm(totals[cell]) or 1)
        if balls.first_holding(centroid)[0] == NO_BALL:
            balls.centres[centroid.size] = np.vstack(
                [*balls.centres.get(centroid.size, ()), centroid]
            )
    return balls


def link_within_balls(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` that shares a ``ball`` and ``label``, with its cluster ``root`` and ``links`` count."""
    keys = ["label", "length", "ball"]
    members = (
        nodes.where(col("ball") != NO_BALL)
        .withColumn("length", size("embedding"))
        .drop("embedding")
    )
    totals = checkpoint_table(
        members.groupBy(keys).agg(
            F.min("node").alias("root"), F.sum("copies").alias("total")
        )
    )
    linked = totals.attach_to(members, keys).select(
        "node", "root", (col("total") - col("copies")).alias("links")
    )
    return linked.where(col("links") > 0)


def _sum_unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = batch["cell"].to_numpy()
        unique_cells = np.unique(cells)
        totals = [
            normalize_rows(batch["embedding"].filter(cells == cell)).sum(axis=0)
            for cell in unique_cells
        ]
        yield pa.record_batch(
            {"cell": unique_cells, "total": pa.array(totals, pa.list_(pa.float64()))}
        )
