import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from teamscore.llm.components import connected_components
from teamscore.llm.simhash import (
    find_hamming_links,
    drop_near_duplicates,
    simhash,
    group_by_simhash,
)
from teamscore.llm.stored import checkpoint_table
from tests.llm.support import (
    documents,
    frame,
    make_edge_case_texts,
    generate_text,
    find_connected_components,
    to_multiset,
    with_clashing_columns,
)


def signed(number):
    return number - (number >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
        )
    )


@pytest.fixture(scope="module")
def corpus():
    """Return rows, their fingerprints and group IDs computed by brute-force pairwise comparison."""
    originals = [generate_text(500, seed) for seed in range(5)]
    texts = [
        *originals,
        originals[0].upper(),
        "one",
        "two words",
        "TWO\twords",
        "a b c d",
    ]
    texts += [
        f"{original} {generate_text(extra_words, extra_words)}"
        for original in originals
        for extra_words in (1, 2, 4, 9)
    ]
    rows = [*enumerate(reversed(texts)), *make_edge_case_texts(), (None, originals[1])]
    fingerprints = [reference_simhash(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    return rows, fingerprints, find_connected_components(len(rows), edges)


def get_min_id_by_group(rows, groups):
    ids_by_group = defaultdict(list)
    for (doc_id, _), group in zip(rows, groups):
        ids_by_group[group] += [] if doc_id is None else [doc_id]
    return {
        group: min(doc_ids, default=None) for group, doc_ids in ids_by_group.items()
    }


def test_groups_match_brute_force(spark, corpus):
    rows, fingerprints, groups = corpus
    min_ids = get_min_id_by_group(rows, groups)
    expected = Counter(
        (doc_id, fingerprint, min_ids[group])
        for (doc_id, _), fingerprint, group in zip(rows, fingerprints, groups)
    )
    assert (
        to_multiset(group_by_simhash(with_clashing_columns(documents(spark, rows))))
        == expected
    )


def test_deduplication_keeps_one_row_per_group(spark, corpus, tiny_tasks):
    rows, _, groups = corpus
    docs = with_clashing_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df.select("doc_id")) == Counter(
        zip(get_min_id_by_group(rows, groups).values())
    )


def test_single_shingle_simhash_equals_spark_xxhash64(spark):
    row = (
        spark.range(1)
        .select(simhash(lit(" Été  IS\nhere ")), xxhash64(lit("Été is here")))
        .first()
    )
    assert row[0] == row[1]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_hamming_links_connect_exactly_the_fingerprints_within_radius(spark, radius):
    rng, fingerprints = random.Random(radius), set()
    for centre in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]:
        fingerprints |= {
            centre,
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))),
        }
    fingerprints |= {centre ^ rng.getrandbits(14) << 50 for _ in range(60)}
    fingerprints = sorted(map(signed, fingerprints))

    links = find_hamming_links(
        checkpoint_table(frame(spark, list(zip(fingerprints)), "node long")), radius
    ).collect()
    expected_edges = [
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= radius
    ]
    actual_edges = [tuple(sorted(map(fingerprints.index, link))) for link in links]
    assert set(actual_edges) <= set(expected_edges)
    assert find_connected_components(
        len(fingerprints), actual_edges
    ) == find_connected_components(len(fingerprints), expected_edges)


def test_connected_components_handles_long_paths_and_large_star_graphs(
    spark, tiny_tasks
):
    edges = [
        *((node, node + 1) for node in range(60)),
        *((100, leaf) for leaf in range(101, 180)),
        (200, 201),
    ] * 2
    nodes_by_root = defaultdict(set)
    for node, root in connected_components(
        frame(spark, edges, "a long, b long")
    ).rows.collect():
        nodes_by_root[root].add(node)
    assert sorted(nodes_by_root.values(), key=min) == [
        set(range(61)),
        set(range(100, 180)),
        {200, 201},
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_by_simhash(documents(spark, [])).count() == 0
