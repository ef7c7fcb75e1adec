"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from teamscore.llm.stored import CheckpointedTable, checkpoint_table
from teamscore.session import add_package_to_worker_path
from teamscore.skew.groups import group_rows
from teamscore.sources.files import TemporaryFolder
from teamscore.sources.scratch import own_scratch


def connected_components(edges_df: DataFrame) -> CheckpointedTable:
    """Return ``node`` and ``root`` for every node with an edge. Nodes share a root if and only if they are connected.

    ``edges_df`` has two non-null long columns. Each iteration relabels every node as its neighbour with the
    lowest hash, which removes a constant fraction of the nodes regardless of graph topology. This needs only
    a combinable aggregate and lookup joins, so nodes may have any degree. Iterations are checkpointed and
    continue until the remaining edges fit within the session's row limit for a single task.
    """
    spark = edges_df.sparkSession
    add_package_to_worker_path(spark)
    (edges, folder), parent_tables = _store_edges(edges_df.toDF("node", "other")), []
    while edges.count > group_rows(spark):
        parent_tables.append(_choose_parents(edges.rows, seed=len(parent_tables)))
        contracted, previous_folder = edges.rows, folder
        for _ in range(2):
            contracted = (
                parent_tables[-1]
                .attach_to(contracted, ["node"])
                .select("other", "parent")
                .toDF("node", "other")
            )
        edges, folder = _store_edges(contracted)
        previous_folder.remove()

    roots = checkpoint_table(
        edges.rows.coalesce(1).mapInArrow(
            _resolve_components_locally, "node long, root long"
        )
    )
    folder.remove()
    for parents in reversed(parent_tables):
        joined = roots.select(col("node").alias("parent"), "root").attach_to(
            parents.rows, ["parent"], "left"
        )
        roots = checkpoint_table(
            joined.select("node", coalesce("root", "parent").alias("root"))
        )
    return roots


def label_components(nodes: DataFrame, roots: CheckpointedTable) -> CheckpointedTable:
    """Add a ``leader`` column to ``nodes`` with the minimum ``first`` value in each node's component.

    ``nodes`` has one row per ``node``, representing ``copies`` identical rows. An isolated node without
    duplicates is its own leader and is omitted, so the result size depends only on the number of duplicates.
    """
    duplicates = roots.attach_to(nodes, ["node"], "left").where(
        col("root").isNotNull() | (col("copies") > 1)
    )
    members = checkpoint_table(duplicates.withColumn("root", coalesce("root", "node")))
    leaders = CheckpointedTable(
        members.rows.groupBy("root").agg(F.min("first").alias("leader")), members.count
    )
    return checkpoint_table(leaders.attach_to(members.rows, ["root"]).drop("root"))


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the lowest node id in each node's connected component, for ids in ``range(num_nodes)``."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def _store_edges(edges: DataFrame) -> tuple[CheckpointedTable, TemporaryFolder]:
    """Checkpoint the deduplicated undirected edges, without self-loops. Return the table and its folder."""
    normalized = edges.select(
        least("node", "other").alias("node"), greatest("node", "other").alias("other")
    )
    with own_scratch(edges.sparkSession) as folder:
        return (
            checkpoint_table(normalized.where(col("node") != col("other")).distinct()),
            folder,
        )


def _choose_parents(edges: DataFrame, seed: int) -> CheckpointedTable:
    def hash_node(column: str) -> Column:
        return xxhash64(lit(seed), column)

    min_hash_node = when(hash_node("node") < hash_node("other"), col("node")).otherwise(
        col("other")
    )
    candidates = edges.select(
        min_hash_node.alias("offer"), explode(array("node", "other")).alias("end")
    )
    return checkpoint_table(
        candidates.groupBy("end")
        .agg(min_by("offer", hash_node("offer")))
        .toDF("node", "parent")
    )


def _resolve_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["node"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    ]
    if endpoints:
        nodes, indices = np.unique(np.hstack(endpoints), return_inverse=True)
        yield pa.record_batch(
            {
                "node": nodes,
                "root": nodes[
                    find_component_roots(len(nodes), *indices.reshape(2, -1))
                ],
            }
        )
