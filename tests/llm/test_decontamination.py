import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from teamscore.llm import decontamination
from teamscore.llm.decontamination import drop_contaminated, find_contamination
from teamscore.llm.wu_manber import WuManber
from tests.llm.support import (
    documents,
    frame,
    make_edge_case_texts,
    get_physical_plan,
    generate_text,
    to_multiset,
    with_clashing_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"
PASSAGE = generate_text(25, "passage", "br")
BENCHMARK_ITEMS = [
    (10, PASSAGE),
    (10, PASSAGE),
    (9, PASSAGE[30:] + " end"),
    (2, "Short, ITEM"),
    (3, "é"),
    (None, "no id here"),
]
BENCHMARK_ITEMS += [(4, None), (5, " ... "), (6, "a " * 12)]
TEXTS = [
    PASSAGE,
    f"x {PASSAGE.replace(' ', '_-').title()} y",
    " ".join(PASSAGE.split()[3:12]),
    "a " * 9,
    "a " * 30,
]
TEXTS += [
    " ".join(PASSAGE.split()[3:13]),
    "short item short\nitem",
    "shorter item",
    "É é éé",
    "No ID here!",
]
ROWS = [
    *enumerate(TEXTS),
    *make_edge_case_texts(),
    (None, PASSAGE),
    (0, PASSAGE),
    (50, generate_text(20_000, 0) + " " + PASSAGE),
]


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def reference_search(text):
    tokens = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_tokens in (
        (item_id, tokenize(item_text)) for item_id, item_text in BENCHMARK_ITEMS
    ):
        ngrams = {
            tuple(item_tokens[start : start + 10])
            for start in range(max(len(item_tokens) - 9, bool(item_tokens)))
        }
        ngram_size = min(len(item_tokens), 10)
        for start in range(len(tokens)):
            if tuple(tokens[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    return (
        len(tokens),
        tuple(sorted(matched_positions)),
        tuple(sorted(map(str, matched_item_ids - {None}))),
    )


token_sequences = st.lists(
    st.sampled_from([b"a", b"b", b"c"]), min_size=1, max_size=12
).map(tuple)


@settings(database=None, deadline=None)
@given(
    st.sets(token_sequences, min_size=1, max_size=6),
    st.lists(token_sequences, max_size=6),
    st.integers(1, 12),
)
def test_wu_manber_shifts_do_not_skip_matches(patterns, fillers, ngram_size):
    tokens = tuple(
        token
        for pair in zip(fillers, sorted(patterns))
        for part in pair
        for token in part
    )
    items = sorted(patterns)
    ngrams = {
        (item[start : start + ngram_size], i)
        for i, item in enumerate(items)
        for start in range(max(len(item) - ngram_size, 0) + 1)
    }
    expected = [
        (start, len(ngram), i)
        for start in range(len(tokens))
        for ngram, i in ngrams
        if tokens[start : start + len(ngram)] == ngram
    ]
    matches = WuManber(list(map(b" ".join, items)), ngram_size).find(tokens)
    assert sorted(
        (start, length, i)
        for start, length, item_indices in matches
        for i in item_indices
    ) == sorted(expected)


@pytest.mark.parametrize("shard_bytes", [1 << 20, 1_500])
def test_contamination_matches_brute_force_search(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(decontamination, "_PASSAGE_WINDOWS", 7)
    docs_df = with_clashing_columns(documents(spark, ROWS))
    benchmark_df = with_clashing_columns(
        frame(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    )
    expected = [(doc_id, *reference_search(text)) for doc_id, text in ROWS]
    assert to_multiset(
        find_contamination(docs_df, benchmark_df, shard_bytes=shard_bytes)
    ) == Counter(expected)

    clean_df = drop_contaminated(docs_df, benchmark_df, shard_bytes=shard_bytes)
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df.select("doc_id")) == Counter(
        (doc_id,)
        for doc_id, _, matched_positions, _ in expected
        if not matched_positions
    )


def test_small_benchmark_avoids_shuffle(spark):
    assert "Exchange" not in get_physical_plan(
        find_contamination(
            documents(spark, ROWS[:3]), frame(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
        )
    )


def test_empty_tables(spark):
    assert find_contamination(
        documents(spark, [(1, "a b")]), frame(spark, [], BENCHMARK_SCHEMA)
    ).collect() == [(1, 2, [], [])]
    assert (
        find_contamination(
            documents(spark, []), frame(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
        ).count()
        == 0
    )
