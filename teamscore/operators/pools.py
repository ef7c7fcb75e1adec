"""Team pools: connected components of the graph with teams as nodes and matches as edges."""

from itertools import count

from pyspark.sql import DataFrame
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

from teamscore.skew.joins import join_lookup
from teamscore.sources.scratch import materialize, materialize_measuring


def team_pools(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Return every registered or scheduled team with its pool's ID (the smallest team ID) and size."""
    edges = matches.select(
        col("home_team_id").alias("a"), col("visitor_team_id").alias("b")
    )
    nodes = (
        teams.select(col("team_id").alias("node"))
        .union(edges.select(explode(array("a", "b"))))
        .dropna()
        .distinct()
    )
    members = materialize(connected_components(nodes, edges))
    pools = members.groupBy("component").agg(
        F.min("node").alias("pool_id"), F.count("*").alias("pool_size")
    )
    return join_lookup(members, pools, ["component"]).select(
        col("node").alias("team_id"), "pool_id", "pool_size"
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its connected ``component``, given undirected edges ``(a, b)``.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", ICDE 2020). Each iteration relabels every node to the node with the lowest hash
    among itself and its neighbours. This removes a constant fraction of the nodes regardless of graph
    topology, so even a long path needs only a logarithmic number of iterations, each on less data.
    """
    label_mappings = []
    for salt in count():
        edges, metrics = materialize_measuring(
            _deduplicate_edges(edges), links=F.count("*")
        )
        if not metrics["links"]:
            break
        label_mapping = _find_min_hash_neighbours(edges, salt)
        label_mappings.append(label_mapping)
        edges = _relabel_nodes(
            _relabel_nodes(edges, "a", label_mapping), "b", label_mapping
        )

    # Compose the mappings in reverse order so that all but the final joins are between small tables.
    labels = nodes.withColumn("component", col("node"))
    if label_mappings:
        composed_mapping = label_mappings.pop()
        for label_mapping in reversed(label_mappings):
            composed_mapping = _relabel_nodes(label_mapping, "name", composed_mapping)
        labels = _relabel_nodes(labels, "component", composed_mapping)
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    return (
        edges.where(col("a") != col("b"))
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _find_min_hash_neighbours(edges: DataFrame, salt: int) -> DataFrame:
    """Map each ``node`` that has an edge to ``name``, the lowest-hash node among itself and its neighbours."""
    a_hash, b_hash = (xxhash64(lit(salt), endpoint) for endpoint in "ab")
    return (
        edges.select(
            explode(array("a", "b")).alias("node"),
            when(a_hash < b_hash, col("a")).otherwise(col("b")).alias("name"),
            least(a_hash, b_hash).alias("hash"),
        )
        .groupBy("node")
        .agg(min_by("name", "hash").alias("name"))
    )


def _relabel_nodes(df: DataFrame, column: str, label_mapping: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their new labels, leaving unmapped nodes unchanged."""
    new_labels = label_mapping.select(
        col("node").alias(column), col("name").alias("new_name")
    )
    return (
        join_lookup(df, new_labels, [column], "left")
        .withColumn(column, coalesce("new_name", column))
        .drop("new_name")
    )
