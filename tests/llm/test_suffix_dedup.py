"""Test substring deduplication against a brute-force count of every window. All texts are synthetic."""

import hashlib
import random
import re
from collections import Counter
from unittest.mock import Mock

import pytest
from hypothesis import given
from hypothesis import strategies as st

from teamscore.llm import anchors, suffix_dedup
from teamscore.llm.anchors import anchored_runs
from teamscore.llm.multikey_sort import SortedStrings
from teamscore.llm.suffix_dedup import decode_trimmed_texts, remove_repeated_substrings
from teamscore.sources.scratch import materialize_measuring
from tests.llm.support import (
    documents,
    make_edge_case_texts,
    get_physical_plan,
    generate_text,
    to_multiset,
    with_clashing_columns,
)


def brute_force_dedup(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        hash(text[start : start + length])
        for _, text in texts
        for start in range(len(text) - length + 1)
    )
    results = []
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[hash(text[start : start + length])] > 1:
                duplicate_mask[start : start + length] = b"\1" * length
        retained_bytes = bytes(
            byte
            for byte, is_duplicate in zip(text, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(text),
                tuple(match.span() for match in re.finditer(b"\1+", duplicate_mask)),
                retained_bytes,
            )
        )
    return results


@given(
    st.lists(
        st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"a" * 7]), max_size=4).map(
            b"".join
        ),
        min_size=1,
    )
)
def test_multikey_quicksort_sorts_and_groups_by_prefix(strings):
    sorted_strings = SortedStrings(strings, 28)
    padded = [string.ljust(28, b"\0") for string in strings]
    assert [padded[index] for index in sorted_strings.order] == sorted(padded)
    for length in (1, 8, 9, 28):
        prefixes = sorted({string[:length] for string in padded})
        assert sorted_strings.classes(length).tolist() == [
            prefixes.index(string[:length]) + 1 for string in padded
        ]


@given(st.text("ab", max_size=120).map(str.encode), st.integers(1, 30))
def test_runs_cover_each_window_once_and_equal_windows_share_anchor(text, length):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(anchors, "_WINDOWS_AT_ONCE", 25)
        runs = anchored_runs(text, length)
    covered_windows = [
        (run.start + offset, run.anchor - offset % run.windows, run.lead)
        for run in runs
        for offset in range(run.windows * run.copies)
    ]
    assert [start for start, _, _ in covered_windows] == list(
        range(len(text) - length + 1)
    )
    window_anchors = {
        (text[start : start + length], *anchor) for start, *anchor in covered_windows
    }
    assert len(window_anchors) == len({window for window, _, _ in window_anchors})


def test_periodic_text_produces_few_runs():
    assert len(anchored_runs(b"x" * 100_000, 400)) == 1
    assert len(anchored_runs(b"spam and eggs " * 10_000, 400)) < 20


def test_removes_only_duplicates_of_at_least_min_length(spark):
    passage = generate_text(200, "passage")
    rows = [
        (1, f"<{passage[:400]}>"),
        (2, f"[{passage[:400]}]"),
        (3, f"<{passage[500:899]}>"),
        (4, passage[500:899]),
    ]
    actual = {
        row.doc_id: (row.spans, row.kept)
        for row in remove_repeated_substrings(documents(spark, rows)).collect()
    }
    assert (actual[1], actual[2]) == (([(1, 401)], b"<>"), ([(1, 401)], b"[]"))
    assert actual[3][0] == actual[4][0] == []


def test_decoding_drops_partial_utf8_characters(spark):
    # The characters before the digits share their last UTF-8 byte and those after share their first, so the duplicate spans split them.
    rows = [
        (1, "aé0123456789èb-XYZxyzXYZ+ü"),
        (2, "c©0123456789êd XYZxyzXYZ"),
        (3, "ñandú"),
        (4, None),
        (None, ""),
    ]
    decoded_df = decode_trimmed_texts(
        remove_repeated_substrings(documents(spark, rows), length=8)
    )
    assert to_multiset(decoded_df) == Counter(
        [(1, "ab-+ü"), (2, "cd "), (3, "ñandú"), (4, ""), (None, "")]
    )


def test_edge_case_rows_match_brute_force(spark):
    shared_text = generate_text(90, "shared", "br")
    rows = [
        *make_edge_case_texts(),
        *[(1, generate_text(200, "repeated row"))] * 2,
        *[(None, generate_text(200, "repeated without an id"))] * 2,
        (2, f"é{shared_text}é{generate_text(50, 1)}©{shared_text}è"),
        (3, "ab" * 200 + "a"),
        (4, "cd" * 201),
        (5, generate_text(100, "halves")[:250]),
        (6, generate_text(100, "halves")[250:]),
        (7, generate_text(100, "halves")),
    ]
    assert to_multiset(
        remove_repeated_substrings(with_clashing_columns(documents(spark, rows)))
    ) == Counter(brute_force_dedup(rows, 400))


# Five passes are needed only if the fourth had to split the runs into single windows.
@pytest.mark.parametrize(
    ("length", "bucket_rows", "passes"), [(24, 40, 4), (24, 20, 5), (7, 100, 2)]
)
def test_common_passages_are_compared_across_buckets(
    spark, monkeypatch, length, bucket_rows, passes
):
    rng = random.Random(length)
    parts = [
        "".join(rng.choices("abc\0é", k=rng.randint(1, length))) for _ in range(25)
    ]
    common_text = generate_text(10, "common")[: length - 3]
    rows = [
        (
            n,
            "".join(
                [
                    *rng.choices(parts, k=2),
                    common_text * (n % 3 == 0),
                    *rng.choices(parts),
                ]
            ),
        )
        for n in range(150)
    ]
    calls = []
    original_materialize = suffix_dedup.materialize_measuring
    monkeypatch.setattr(
        suffix_dedup,
        "materialize_measuring",
        lambda *args, **kwargs: calls.append(1)
        or original_materialize(*args, **kwargs),
    )

    assert to_multiset(
        remove_repeated_substrings(documents(spark, rows), length, bucket_rows)
    ) == Counter(brute_force_dedup(rows, length))
    assert len(calls) >= passes


def test_suffixes_with_long_common_prefix_are_compared_across_buckets(
    spark, monkeypatch
):
    monkeypatch.setattr(
        suffix_dedup,
        "materialize_measuring",
        materialize_spy := Mock(wraps=materialize_measuring),
    )
    separator = "-" * 30
    rows = [
        (n, separator.join(["", *generate_text(12, n % 70).split(), ""]))
        for n in range(100)
    ]
    assert to_multiset(
        remove_repeated_substrings(documents(spark, rows), 200, 60)
    ) == Counter(brute_force_dedup(rows, 200))

    [first_partition_key] = re.findall(
        r"rangepartitioning\((.*?) ASC",
        get_physical_plan(materialize_spy.call_args_list[0].args[0]),
    )
    assert first_partition_key.endswith(", 24)") and materialize_spy.call_count > 1


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []
