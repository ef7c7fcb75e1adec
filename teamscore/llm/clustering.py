"""K-means with integer arithmetic, so results are deterministic across partitionings and reruns.

Each vector's distances to a few pivots are computed once and stored with it. In every iteration they give
bounds that prune centroids (see :mod:`teamscore.llm.simplex`), and only the rest need exact distances.
Vectors are never shuffled: each task emits one partial sum per cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    call_function,
    col,
    collect_list,
    concat,
    floor,
    forall,
    lit,
    pmod,
    posexplode,
    raise_error,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from teamscore.llm.columns import collection_literal
from teamscore.llm.simplex import Simplex, distance_bounds, squared_distances
from teamscore.session import add_package_to_worker_path
from teamscore.sources.scratch import materialize

# Every task receives all centroids, so cap their total size at 128 MB.
MAX_CENTROID_COMPONENTS = 1 << 24

_BOUNDS_PER_BATCH = 1 << 20
_ASSIGNMENT_SCHEMA = "cluster int, distance long, compared int"


@dataclass(frozen=True, eq=False)
class Clustering:
    """A k-means result: the final ``centroids`` and a ``members`` DataFrame of cluster assignments.

    Each row has the ``vec_id``, its ``cluster``, its squared ``distance`` to that centroid, and the
    number of exact distance computations it needed (``compared``).
    """

    centroids: list[list[int]]
    members: DataFrame

    def with_inertia(self) -> DataFrame:
        """Return the members with per-cluster and total inertia. A sum that overflows a long is null."""
        sums = dict(
            self.members.groupBy("cluster")
            .agg(F.sum(col("distance").cast("decimal(38, 0)")))
            .collect()
        )
        totals = [
            *(int(sums.get(cluster, 0)) for cluster in range(len(self.centroids))),
            int(sum(sums.values())),
        ]
        inertias = collection_literal(
            [total if total < 1 << 63 else None for total in totals], "array<long>"
        )
        return self.members.withColumns(
            {
                "cluster_inertia": inertias[col("cluster")],
                "inertia": inertias[len(self.centroids)],
            }
        )


def cluster_vectors(
    vectors: DataFrame,
    dimensions: int,
    clusters: int,
    rounds: int,
    scale: int = 64,
    pivots: int = 32,
    seed: int = 1,
) -> Clustering:
    """Cluster the ``embedding`` column, quantizing each component x to the integer ``floor(scale * x)``.

    Centroids are initialized from the vectors with the lowest SHA-256 of ``<seed>:<vec_id>``. These also serve
    as ``pivots``, which only affect performance. Each iteration updates a centroid to the floor of its members'
    mean. Ties go to the lowest cluster index, and an empty cluster keeps its centroid. Iteration stops early
    once no centroid changes, since further iterations would have no effect.

    Vectors that are null, have the wrong length, or contain a null or non-finite component are dropped.
    Duplicate rows all count. During initialization, null ids sort last and equal ids are ordered by vector.
    With fewer vectors than ``clusters``, there is one centroid per vector, and empty input gives no members.
    Other columns are ignored. The job fails if a component is large enough that a squared distance could
    overflow a long; use a smaller ``scale`` in that case.
    """
    if (
        min(dimensions, clusters, pivots) < 1
        or max(clusters, pivots) * dimensions > MAX_CENTROID_COMPONENTS
    ):
        raise ValueError(
            f"centroids and pivots must each have from 1 to {MAX_CENTROID_COMPONENTS} components in all"
        )
    add_package_to_worker_path(vectors.sparkSession)
    points = _quantize_vectors(vectors, dimensions, scale)
    sample_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    sorted_points = points.select(sample_key.alias("draw"), "point").orderBy(
        asc_nulls_last("draw"), "point"
    )
    seeds = np.array(
        [row.point for row in sorted_points.take(max(clusters, pivots))], np.int64
    ).reshape(-1, dimensions)

    search = CentroidSearch(Simplex.spanned_by(seeds[:pivots]), seeds[:clusters])
    points = materialize(
        points.withColumn("to_pivots", search.pivot_distances(col("point")))
    )
    for _ in range(rounds):
        previous = search
        search = search.moved_to_means(points)
        if np.array_equal(search.centroids, previous.centroids):
            break
    members = points.select("vec_id", search.assignment().alias("nearest")).select(
        "vec_id", "nearest.*"
    )
    return Clustering(search.centroids.tolist(), materialize(members))


def assign_to_centroids(
    vectors: DataFrame, centroids: list[list[int]], scale: int = 64, pivots: int = 32
) -> DataFrame:
    """Assign new vectors to centroids fitted at the same ``scale``, returning rows like ``Clustering.members``.

    Nothing is shuffled or materialized, so ``vectors`` may be a streaming DataFrame. Invalid rows and ties
    are handled as in :func:`cluster_vectors`. The first ``pivots`` centroids are used as pivots.
    """
    centroid_matrix = np.array(centroids, np.int64)
    if pivots < 1 or not 0 < centroid_matrix.size <= MAX_CENTROID_COMPONENTS:
        raise ValueError(
            f"there must be a pivot, and from 1 to {MAX_CENTROID_COMPONENTS} components of centroids"
        )
    add_package_to_worker_path(vectors.sparkSession)
    search = CentroidSearch(
        Simplex.spanned_by(centroid_matrix[:pivots]), centroid_matrix
    )
    points = _quantize_vectors(vectors, centroid_matrix.shape[1], scale)
    with_distances = points.withColumn(
        "to_pivots", search.pivot_distances(col("point"))
    )
    return with_distances.select("vec_id", search.assignment().alias("nearest")).select(
        "vec_id", "nearest.*"
    )


@dataclass(frozen=True, eq=False)
class CentroidSearch:
    """Nearest-centroid search over rows with a ``point`` and its pivot distances (``to_pivots``)."""

    simplex: Simplex
    centroids: np.ndarray

    def nearest(self, points: np.ndarray, to_pivots: np.ndarray) -> np.ndarray:
        """Return a (3, n) array of each point's cluster, squared distance and number of exact comparisons."""
        centroid_apexes = self.simplex.apexes(self.simplex.distances(self.centroids))
        point_apexes = self.simplex.apexes(to_pivots)
        batch_size = max(_BOUNDS_PER_BATCH // len(centroid_apexes), 1)
        result = np.empty((3, len(points)), np.int64)
        for start in range(0, len(points), batch_size):
            batch = slice(start, start + batch_size)
            result[:, batch] = self._compare(
                points[batch], *distance_bounds(point_apexes[batch], centroid_apexes)
            )
        return result

    def pivot_distances(self, point: Column) -> Column:
        """Return an array column of the point's distances to the pivots, to be stored as ``to_pivots``."""

        def compute_distances(points: pa.Array) -> pa.Array:
            return _to_list_array(self.simplex.distances(_to_matrix(points)))

        return arrow_udf(compute_distances, "array<long>")(point)

    def assignment(self) -> Column:
        """Return the result of :meth:`nearest` as a struct column."""

        def assign(points: pa.Array, to_pivots: pa.Array) -> pa.Array:
            cluster, distance, compared = self.nearest(
                _to_matrix(points), _to_matrix(to_pivots)
            )
            fields = {
                "cluster": cluster.astype(np.int32),
                "distance": distance,
                "compared": compared.astype(np.int32),
            }
            return pa.StructArray.from_arrays(fields.values(), list(fields))

        return arrow_udf(assign, _ASSIGNMENT_SCHEMA)("point", "to_pivots")

    def moved_to_means(self, points: DataFrame) -> CentroidSearch:
        """Run one k-means iteration and return the updated search. Collects one row per cluster to the driver."""
        partial = points.select("point", "to_pivots").mapInArrow(
            self._sum_by_cluster, "cluster long, sums array<long>"
        )
        totals = (
            partial.select("cluster", posexplode("sums").alias("axis", "amount"))
            .groupBy("cluster", "axis")
            .agg(F.sum(col("amount").cast("decimal(38, 0)")).alias("total"))
            .groupBy("cluster")
            .agg(
                sort_array(collect_list(struct("axis", "total")))["total"].alias(
                    "totals"
                )
            )
        )
        count = col("totals")[0]
        means = transform(
            "totals",
            lambda total: call_function("div", total - pmod(total, count), count),
        )
        centroids = self.centroids.copy()
        for cluster, (_, *mean) in totals.select("cluster", means).collect():
            centroids[cluster] = mean
        return replace(self, centroids=centroids)

    def _compare(
        self, points: np.ndarray, lower: np.ndarray, upper: np.ndarray
    ) -> list[np.ndarray]:
        """Compute exact distances in order of lower bound, until no remaining centroid can be closer or tie."""
        rows = np.arange(len(points))
        min_upper = upper.min(axis=1)
        cluster = np.zeros_like(rows)
        compared = np.zeros_like(rows)
        distance = np.full_like(rows, np.iinfo(np.int64).max)
        for candidates in lower.argsort(axis=1).T:
            rows = rows[
                lower[rows, candidates[rows]]
                <= np.minimum(min_upper[rows], distance[rows])
            ]
            if not len(rows):
                break
            exact = squared_distances(points[rows], self.centroids[candidates[rows]])
            is_better = (exact < distance[rows]) | (
                (exact == distance[rows]) & (candidates[rows] < cluster[rows])
            )
            cluster[rows[is_better]], distance[rows[is_better]] = (
                candidates[rows[is_better]],
                exact[is_better],
            )
            compared[rows] += 1
        return [cluster, distance, compared]

    def _sum_by_cluster(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the member count followed by the vector sum for each cluster present in the partition."""
        sums = np.zeros((len(self.centroids), 1 + self.centroids.shape[1]), np.int64)
        for batch in batches:
            points, to_pivots = map(_to_matrix, batch.columns)
            np.add.at(
                sums,
                self.nearest(points, to_pivots)[0],
                np.insert(points, 0, 1, axis=1),
            )
        nonempty_clusters = np.flatnonzero(sums[:, 0])
        yield pa.record_batch(
            {
                "cluster": nonempty_clusters,
                "sums": _to_list_array(sums[nonempty_clusters]),
            }
        )


def _quantize_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    limit = int(2**30 / dimensions**0.5)
    range_error = raise_error(
        f"a component times the scale {scale} is beyond {limit}; choose a smaller scale"
    )
    is_valid = (size(vector) == dimensions) & forall(
        vector, lambda value: F.abs(value) < float("inf")
    )
    point = transform(
        vector,
        lambda x: when(F.abs(x * scale) < limit, floor(x * scale)).otherwise(
            range_error
        ),
    )
    return vectors.where(is_valid).select("vec_id", point.alias("point"))


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1]).cast(
        pa.list_(pa.int64())
    )
