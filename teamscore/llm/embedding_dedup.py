"""Detect near-duplicate embeddings with E8 lattice hashing.

Identical vectors are deduplicated into one node. In every hash table a node is indexed in its home cell
(as a *resident*) and probes that cell and its nearest neighbours (as a *visitor*). Vectors are shuffled only
to cells shared by several nodes, where visitors and residents are compared by exact cosine similarity.
Large cells are split into tiles of bounded size. Matching pairs are never shuffled: each task emits a count
and one link per node. A large group of near duplicates is assigned to one *ball*, whose members need no
pairwise comparison.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    exists,
    explode,
    forall,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from teamscore.llm.balls import NO_BALL, find_balls, link_within_balls
from teamscore.llm.columns import integer_divide
from teamscore.llm.components import connected_components, label_components
from teamscore.llm.lattice import LatticeHash
from teamscore.llm.stored import CheckpointedTable, checkpoint_table
from teamscore.llm.tile_links import link_tiles
from teamscore.llm.vectors import cell_codes
from teamscore.session import add_package_to_worker_path

_DIGEST_KEY = ["digest", "second_digest"]


def group_similar_embeddings(
    embeddings: DataFrame,
    hasher: LatticeHash,
    tile_rows: int = 512,
    max_balls: int = 1024,
) -> DataFrame:
    """Return ``vec_id``, ``n_links`` and ``component_id`` for every row of ``vec_id``, ``embedding`` and ``label``.

    Two rows are linked if they have the same label and vector length, collide in a hash table, and their
    double-precision cosine similarity meets the threshold of ``hasher``. ``n_links`` counts the other
    directly linked rows, and ``component_id`` is the smallest id in the connected component.

    A row has no links if its label is null, or its vector is null, empty, zero or contains a null or
    non-finite value. Duplicate rows each get an output row and link to each other. Null ids are skipped
    when choosing the smallest. Other columns are ignored, and empty input gives an empty result.

    Up to ``max_balls`` dense clusters are processed in linear time. All other pairs that share a cell are
    compared in tiles of about ``tile_rows`` by ``tile_rows``, so ``max_balls`` does not affect recall.
    """
    add_package_to_worker_path(embeddings.sparkSession)
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("label").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    digests = [
        xxhash64(lit(name), is_valid, "label", "embedding").alias(name)
        for name in _DIGEST_KEY
    ]
    hashed = embeddings.select("vec_id", "label", "embedding", *digests)

    grouped = hashed.where(is_valid).groupBy(*_DIGEST_KEY, "label", "embedding")
    deduplicated = grouped.agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first")
    )
    nodes = checkpoint_table(
        deduplicated.withColumn("node", monotonically_increasing_id())
    ).rows

    links = checkpoint_table(_find_links(nodes, hasher, tile_rows, max_balls))
    components = label_components(
        nodes.drop("label", "embedding"),
        connected_components(links.rows.select("node", "root")),
    )
    degrees = CheckpointedTable(
        links.rows.groupBy("node").agg(F.sum("links").alias("links")), components.count
    )
    summary = CheckpointedTable(
        degrees.attach_to(components.rows, ["node"], "left"), components.count
    )

    return summary.attach_to(
        hashed.select("vec_id", *_DIGEST_KEY), _DIGEST_KEY, "left"
    ).select(
        "vec_id",
        (zeroifnull("links") + zeroifnull(col("copies") - 1)).alias("n_links"),
        coalesce("leader", "vec_id").alias("component_id"),
    )


def _find_links(
    nodes: DataFrame, hasher: LatticeHash, tile_rows: int, max_balls: int
) -> DataFrame:
    """Return rows of a ``node``, a ``root`` it is connected to, and a partial count of its ``links``."""

    def compare_candidates(nodes_with_ball: DataFrame) -> DataFrame:
        tiles = _build_tiles(nodes_with_ball, hasher, tile_rows)
        return tiles.mapInArrow(
            partial(link_tiles, hasher), "node long, root long, links long"
        )

    balls = find_balls(nodes, hasher, tile_rows, max_balls)
    if not balls.centres:
        return compare_candidates(nodes.withColumn("ball", lit(NO_BALL)))
    nodes_with_ball = checkpoint_table(
        nodes.withColumn("ball", balls.number(col("embedding")))
    ).rows
    return compare_candidates(nodes_with_ball).unionByName(
        link_within_balls(nodes_with_ball)
    )


def _build_postings(nodes: DataFrame, hasher: LatticeHash) -> DataFrame:
    """Return one narrow row, without the embedding, for each cell that a node probes."""
    hashed = nodes.select(
        "node", "label", "ball", cell_codes(col("embedding"), hasher).alias("codes")
    )
    table_index = integer_divide(col("pos"), hasher.cells_per_table)
    return hashed.select("node", "label", "ball", posexplode_outer("codes")).select(
        "node",
        "ball",
        xxhash64("label", table_index, "col").alias("cell"),
        table_index.alias("table"),
        (col("pos") % hasher.cells_per_table == 0).alias("home"),
    )


def _plan_tile_grids(postings: DataFrame, tile_rows: int) -> DataFrame:
    """Return the tile grid dimensions and most frequent ball (``core``) for each cell with candidate pairs.

    Non-core visitors and residents fill ``height`` rows and ``width`` columns. Core visitors and residents
    follow in ``core_height`` rows and ``core_width`` columns. The core-by-core block is skipped.
    """
    visitors = col("visitors")
    residents = col("residents")
    counts = F.count("*").alias("visitors"), count_if("home").alias("residents")
    shared_cells = (
        postings.groupBy("cell").agg(*counts).where((visitors > 1) & (residents > 0))
    )
    ball_counts = (
        postings.where(col("ball") != NO_BALL).groupBy("cell", "ball").agg(*counts)
    )
    cores = ball_counts.groupBy("cell").agg(
        F.max(struct(visitors, residents, "ball")).alias("core")
    )

    core_visitors = zeroifnull("core.visitors")
    core_residents = zeroifnull("core.residents")
    candidate_cells = shared_cells.join(cores, "cell", "left").where(
        visitors > core_visitors
    )
    return candidate_cells.select(
        "cell",
        col("core.ball").alias("core"),
        ceil((visitors - core_visitors) / tile_rows).alias("height"),
        ceil((residents - core_residents) / tile_rows).alias("width"),
        ceil(core_visitors / tile_rows).alias("core_height"),
        ceil(core_residents / tile_rows).alias("core_width"),
    )


def _build_tiles(nodes: DataFrame, hasher: LatticeHash, tile_rows: int) -> DataFrame:
    """Return one row per tile of each shared cell's visitor-by-resident grid, with its members' vectors."""
    postings = checkpoint_table(_build_postings(nodes, hasher)).rows
    cell_members = (
        checkpoint_table(_plan_tile_grids(postings, tile_rows))
        .attach_to(postings.drop("ball"), ["cell"])
        .join(nodes, "node")
    )

    is_home = col("home")
    tile = col("tile")
    in_core = col("ball").eqNullSafe(col("core"))
    full_width = col("width") + col("core_width")

    def get_grid_index(digest_col: str, dimension: str) -> Column:
        num_buckets = when(in_core, col(f"core_{dimension}")).otherwise(col(dimension))
        return when(in_core, col(dimension)).otherwise(0) + pmod(
            digest_col, greatest(num_buckets, lit(1))
        )

    def get_tile_ids(
        start: Column, step: Column, dimension: str, condition: Column
    ) -> Column:
        count = col(dimension) + when(in_core, 0).otherwise(col(f"core_{dimension}"))
        return when(
            condition & (count > 0), sequence(start, start + (count - 1) * step, step)
        ).otherwise(array())

    row = get_grid_index("digest", "height")
    column = get_grid_index("second_digest", "width")
    row_tiles = get_tile_ids(row * full_width, lit(1), "width", lit(True))
    column_tiles = get_tile_ids(column, full_width, "height", is_home)
    is_visitor = (integer_divide(tile, full_width) == row).alias("visits")
    is_resident = (is_home & (tile % full_width == column)).alias("resides")
    member = struct(
        "node", "digest", "copies", "ball", "embedding", is_visitor, is_resident
    )
    return (
        cell_members.withColumn("tile", explode(array_union(row_tiles, column_tiles)))
        .groupBy("cell", "tile", "table", "label", size("embedding").alias("length"))
        .agg(collect_list(member).alias("members"))
        .select("table", "length", "members")
    )
