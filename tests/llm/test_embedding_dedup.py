import itertools
import math
from collections import Counter

import numpy as np
import pytest

from teamscore.llm.balls import NO_BALL, find_balls
from teamscore.llm.embedding_dedup import group_similar_embeddings
from teamscore.llm.lattice import LatticeHash, nearest_point, nearest_root
from teamscore.session import add_package_to_worker_path
from tests.llm.support import (
    frame,
    find_connected_components,
    to_multiset,
    with_clashing_columns,
)

SCHEMA = "vec_id long, embedding array<double>, label int"
HASHING = LatticeHash.for_recall(0.93)
ROOTS = np.array(
    [
        root
        for root in itertools.product((-1, 0, 1), repeat=8)
        if sum(map(abs, root)) == 2
    ]
    + [root for root in itertools.product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0]
)


def units(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = units(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_decoding_finds_nearest_lattice_point_and_neighbour():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    nearest = nearest_point(points)
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        np.ptp(nearest % 1, axis=1) == 0
    ).all()
    projections = (points - nearest) @ ROOTS.T
    assert projections.max() <= 1
    assert np.array_equal(
        nearest_root(points - nearest), ROOTS[projections.argmax(axis=1)]
    )


def test_rejects_similarity_threshold_of_one():
    with pytest.raises(ValueError):
        LatticeHash.for_recall(1.0)


def test_larger_inputs_use_finer_cells_at_same_recall():
    def count_collisions(hasher, query_vectors, indexed_vectors):
        tables = range(hasher.tables)
        return sum(
            (
                hasher.cells(query_vectors, table)
                == hasher.cells(indexed_vectors, table)[:, :1]
            ).sum(axis=1)
            for table in tables
        )

    rng = np.random.default_rng(5)
    assert LatticeHash.for_rows(0.93, 5_000) == HASHING
    for num_rows in (500_000, 5_000_000):
        hasher, vectors = LatticeHash.for_rows(0.93, num_rows), units(
            rng.normal(size=(500, 64))
        )
        assert num_rows * hasher.collision_rate(0) <= 10
        assert (
            count_collisions(
                hasher, vectors, make_vectors_at_cosine(vectors, 0.9301, rng)
            )
            > 0
        ).mean() >= 0.97

    vectors = units(rng.normal(size=(5000, 64)))
    observed_rate = count_collisions(
        HASHING, vectors, make_vectors_at_cosine(vectors, 0.7, rng)
    ).mean()
    assert HASHING.collision_rate(0.7) == pytest.approx(observed_rate, rel=0.3)


def test_links_pairs_just_above_threshold_but_not_below(spark):
    rng = np.random.default_rng(1)
    base_vectors = units(rng.normal(size=(600, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            make_vectors_at_cosine(base_vectors[:400], 0.9301, rng),
            make_vectors_at_cosine(base_vectors[400:], 0.9299, rng),
        ]
    )
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    link_counts = {
        row.vec_id: row.n_links
        for row in group_similar_embeddings(
            frame(spark, rows, SCHEMA), HASHING
        ).collect()
    }
    assert sum(link_counts[vec_id] == 1 for vec_id in range(400)) >= 0.97 * 400
    assert not any(link_counts[vec_id] for vec_id in range(400, 600))


def test_skewed_cells_match_brute_force_counts_and_groups(spark, tiny_tasks):
    rng = np.random.default_rng(2)
    cluster = units(rng.normal(size=(1, 32)) + 0.1 * rng.normal(size=(70, 32)))
    chain = [units(rng.normal(size=(1, 32)))]
    for _ in range(12):
        chain.append(make_vectors_at_cosine(chain[-1], 0.96, rng))
    vectors = np.vstack(
        [
            cluster,
            cluster[:1].repeat(30, axis=0),
            *chain,
            chain[3],
            units(rng.normal(size=(80, 32))),
        ]
    )
    labels = np.where(np.arange(len(vectors)) % 17 == 5, 1, 0)

    adjacency = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)
    component_ids = find_connected_components(len(vectors), zip(*np.nonzero(adjacency)))
    expected = Counter(
        zip(range(len(vectors)), (adjacency.sum(axis=1) - 1).tolist(), component_ids)
    )
    df = frame(
        spark, list(zip(range(len(vectors)), vectors.tolist(), labels.tolist())), SCHEMA
    )
    assert to_multiset(group_similar_embeddings(df, HASHING, tile_rows=16)) == expected


@pytest.mark.parametrize("max_balls", [0, 8])
def test_links_within_between_and_outside_balls_match_brute_force(spark, max_balls):
    rng = np.random.default_rng(3)
    centre = units(rng.normal(size=(1, 32)))
    centres = np.vstack(
        [
            centre,
            make_vectors_at_cosine(centre, 0.97, rng),
            units(rng.normal(size=(1, 32))),
        ]
    )
    dense_clusters = make_vectors_at_cosine(centres.repeat(100, axis=0), 0.9995, rng)
    vectors = np.vstack(
        [
            dense_clusters,
            dense_clusters[:5],
            make_vectors_at_cosine(centre.repeat(8, axis=0), 0.98, rng),
        ]
    )
    labels = np.where(np.arange(len(vectors)) % 17 == 5, 1, 0)

    adjacency = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)
    component_ids = find_connected_components(len(vectors), zip(*np.nonzero(adjacency)))
    expected = Counter(
        zip(range(len(vectors)), (adjacency.sum(axis=1) - 1).tolist(), component_ids)
    )
    df = frame(
        spark, list(zip(range(len(vectors)), vectors.tolist(), labels.tolist())), SCHEMA
    )
    high_recall_hasher = LatticeHash.for_recall(0.93, recall=0.9999)
    assert (
        to_multiset(
            group_similar_embeddings(
                df, high_recall_hasher, tile_rows=24, max_balls=max_balls
            )
        )
        == expected
    )


@pytest.mark.parametrize("to_centre", [0.96, 0.975])
def test_loose_clusters_count_each_pair_once_despite_repeated_collisions(
    spark, to_centre
):
    rng = np.random.default_rng(6)
    centre = units(rng.normal(size=(1, 64)))
    clusters = make_vectors_at_cosine(
        np.vstack([centre, make_vectors_at_cosine(centre, 0.9, rng)]).repeat(
            900, axis=0
        ),
        to_centre,
        rng,
    )
    vectors = np.vstack(
        [
            clusters,
            clusters[::50],
            make_vectors_at_cosine(centre.repeat(700, axis=0), 0.999, rng),
        ]
    )

    adjacency = vectors @ vectors.T >= 0.93
    component_ids = np.arange(len(vectors))
    while not np.array_equal(
        component_ids,
        updated_ids := np.where(adjacency, component_ids, len(vectors)).min(axis=1),
    ):
        component_ids = updated_ids
    expected = Counter(
        zip(
            range(len(vectors)),
            (adjacency.sum(axis=1) - 1).tolist(),
            component_ids.tolist(),
        )
    )
    df = frame(
        spark,
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())],
        SCHEMA,
    )
    coarse_hasher = LatticeHash.for_recall(
        0.93, recall=1 - 1e-11, blocks=1, spread=0.08
    )
    assert to_multiset(group_similar_embeddings(df, coarse_hasher)) == expected


def test_cluster_spanning_many_cells_gets_one_ball(spark):
    add_package_to_worker_path(spark)
    rng = np.random.default_rng(4)
    centre = units(rng.normal(size=(1, 64)))
    near_vectors, far_vectors = (
        make_vectors_at_cosine(centre.repeat(2000, axis=0), cosine, rng)
        for cosine in (0.99, 0.97)
    )
    df = frame(
        spark,
        [(vec_id, vector, 0) for vec_id, vector in enumerate(near_vectors.tolist())],
        SCHEMA,
    )
    balls = find_balls(df, HASHING, crowded_from=10, max_balls=100)
    assert len(balls.centres[64]) == 1
    assert set(balls.first_holding(near_vectors)) == {0} and set(
        balls.first_holding(far_vectors)
    ) == {NO_BALL}


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    expected = [(vec_id, 0, vec_id) for vec_id in range(12)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
        (None, [-1.0, 0.0], 1),
    ]
    expected += [(20, 0, 20), (21, 0, 21), (22, 0, 22), (None, 0, None)]
    rows += [
        (31, [1.0, 2.0], 1),
        (31, [1.0, 2.0], 1),
        (30, [1e200, 2e200], 1),
        (None, [1e-200, 2e-200], 1),
    ]
    expected += [(31, 3, 30), (31, 3, 30), (30, 3, 30), (None, 3, 30)]
    assert to_multiset(
        group_similar_embeddings(
            with_clashing_columns(frame(spark, rows, SCHEMA)), HASHING
        )
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert group_similar_embeddings(frame(spark, [], SCHEMA), HASHING).count() == 0
