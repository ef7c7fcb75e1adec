import math
import random
import re
from collections import Counter, defaultdict

import pytest

from teamscore.llm.mixing import cyclic_weights, golden_stride, plan_mix
from tests.llm.support import (
    documents,
    frame,
    make_edge_case_texts,
    get_physical_plan,
    generate_text,
    to_multiset,
    with_clashing_columns,
)

WEIGHTS_SCHEMA = "source string, weight double"

# Weights 5, 2, 1, 5, 2 split 3,000 words. "B" is capped at 120; after redistribution "é" is capped at 1,290, leaving 1,590.
SOURCE_SIZES = {"B": 40, "a": 2000, "b": 230, "é": 430, None: 300}
TARGET_SIZES = {"B": 120, "a": 636, "b": 318, "é": 1290, None: 636}


@pytest.fixture(scope="module")
def docs(spark):
    sources = [
        source for source, size in SOURCE_SIZES.items() for _ in range(size // 10)
    ]
    rows = [
        (doc_id, generate_text(10, doc_id).replace(" ", " \n", 1), None, source)
        for doc_id, source in enumerate(sources)
    ]
    return with_clashing_columns(documents(spark, rows))


@pytest.fixture(scope="module")
def mix(docs):
    return plan_mix(docs, cyclic_weights(docs, (5, 2, 1)), block_words=7)


def test_excess_from_capped_sources_is_redistributed(docs, mix):
    source_by_doc = dict(docs.select("doc_id", "source").collect())
    taken_by_source = defaultdict(list)
    for row in mix.usage().collect():
        source = source_by_doc[row.doc_id]
        assert (row.size, row.source_size, row.target) == (
            10,
            SOURCE_SIZES[source],
            pytest.approx(TARGET_SIZES[source]),
        )
        taken_by_source[source].append(row.taken)
    assert {
        source: sum(counts) for source, counts in taken_by_source.items()
    } == TARGET_SIZES
    assert all(
        max(counts) <= 30 and max(counts) - min(counts) <= 10
        for counts in taken_by_source.values()
    )


def test_targets_match_iterative_redistribution(spark):
    rng = random.Random(0)
    sizes = {f"s{i:02}": int(2 ** rng.uniform(0, 9)) for i in range(40)}
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sizes)}
    capped = {}
    while True:
        remaining, uncapped = (
            sum(sizes.values()) - sum(capped.values()),
            sizes.keys() - capped.keys(),
        )
        targets = capped | {
            source: remaining * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        if not (
            newly_capped := {
                source: 3 * size
                for source, size in sizes.items()
                if targets[source] > 3 * size
            }
        ):
            break
        capped |= newly_capped

    docs = documents(
        spark,
        [
            (n, generate_text(size, n), None, source)
            for n, (source, size) in enumerate(sizes.items())
        ],
    )
    usage = sorted(plan_mix(docs, cyclic_weights(docs, (5, 2, 1))).usage().collect())
    assert [row.target for row in usage] == pytest.approx(
        [targets[source] for source in sizes]
    )
    assert all(abs(row.taken - row.target) <= 0.5 for row in usage)


def test_blocks_are_full_and_every_prefix_is_balanced(docs, mix):
    texts = dict(docs.select("doc_id", "text").collect())
    slots = defaultdict(list)
    word_counts_by_doc = Counter()
    for excerpt in sorted(
        mix.excerpts(docs).collect(), key=lambda excerpt: (excerpt.slot, excerpt.offset)
    ):
        assert excerpt.text in texts[excerpt.doc_id] and excerpt.offset == len(
            slots[excerpt.slot]
        )
        slots[excerpt.slot] += [excerpt.source] * len(excerpt.text.split())
        word_counts_by_doc[excerpt.doc_id] += len(excerpt.text.split())
    assert list(slots) == list(
        range(sum(math.ceil(target / 7) for target in TARGET_SIZES.values()))
    )
    assert all(len(set(block)) == 1 for block in slots.values())
    assert sum(len(block) != 7 for block in slots.values()) <= len(TARGET_SIZES)
    assert word_counts_by_doc == Counter(
        {row.doc_id: row.taken for row in mix.usage().collect()}
    )

    block_counts = Counter()
    for slot, block in slots.items():
        block_counts[block[0]] += 1
        assert all(
            abs(block_counts[source] - (slot + 1) * target / 3000) < 4
            for source, target in TARGET_SIZES.items()
        )


def test_mix_is_independent_of_partitioning(docs, mix, tiny_tasks):
    shuffled_df = docs.repartition(5)
    assert to_multiset(
        plan_mix(
            shuffled_df, cyclic_weights(shuffled_df, (5, 2, 1)), block_words=7
        ).pieces
    ) == to_multiset(mix.pieces)


def test_handles_edge_case_rows_and_weights(spark):
    rows = [(*row, None, "odd") for row in make_edge_case_texts()] + [
        (1, "not wanted", None, "other"),
        (2, None, None, "hollow"),
    ]
    weights_df = frame(
        spark,
        [("odd", 1.0), ("odd", 1.0), ("hollow", 9.0), ("absent", 9.0), ("other", None)],
        WEIGHTS_SCHEMA,
    )
    sizes = [len((text or "").encode().split()) for _, text in make_edge_case_texts()]
    mix = plan_mix(documents(spark, rows), weights_df, share=5.0, max_epochs=2)
    expected = [
        (doc_id, size, 2 * size)
        for (doc_id, _), size in zip(make_edge_case_texts(), sizes)
    ] + [(1, 2, 0), (2, 0, 0)]
    assert to_multiset(mix.usage().select("doc_id", "size", "taken")) == Counter(
        expected
    )
    excerpts = mix.excerpts(documents(spark, rows)).collect()
    assert sum(len(row.text.encode().split()) for row in excerpts) == 2 * sum(sizes)


def test_texts_are_shuffled_once(docs, mix, tiny_tasks):
    # Expect one shuffle for the texts and one for mix.pieces.
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\((cast\()?document",
                get_physical_plan(mix.excerpts(docs)),
            )
        )
        == 2
    )


def test_mix_includes_every_copy_of_heavily_duplicated_row(spark):
    docs = documents(
        spark, [(1, "ka ki ku", None, "hot")] * 25_000 + [(2, "ta to", None, "hot")]
    )
    excerpts = plan_mix(docs, cyclic_weights(docs, (1,))).excerpts(docs).collect()
    word_counts = Counter(word for excerpt in excerpts for word in excerpt.text.split())
    assert word_counts == {"ka": 25_000, "ki": 25_000, "ku": 25_000, "ta": 1, "to": 1}
    assert len({(excerpt.slot, excerpt.offset) for excerpt in excerpts}) == len(
        excerpts
    )


@pytest.mark.parametrize("slots", [0, 1, 2, 30030, 2**40])
def test_stride_is_coprime_with_slot_count(slots):
    assert math.gcd(golden_stride(slots), slots) == 1


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert plan_mix(empty_df, cyclic_weights(empty_df, (1,))).usage().count() == 0
