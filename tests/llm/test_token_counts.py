import math
import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from teamscore.llm.token_counts import (
    BytePairTokenizer,
    length_histogram,
    length_profile,
    length_quantiles,
    truncated_totals,
)
from tests.llm.support import (
    documents,
    make_edge_case_texts,
    generate_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def tokenizer():
    return BytePairTokenizer.from_file(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    )


@pytest.fixture(scope="module")
def measured(spark, tokenizer):
    """Return a length profile and sorted reference token counts from a Hugging Face tokenizer with the same vocabulary."""
    rows = [
        *make_edge_case_texts(),
        (1, "it's <|endoftext|>  here\n\n"),
        *((seed, generate_text(seed % 40, seed)) for seed in range(99)),
    ]
    reference_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    reference_tokenizer.encode_special_tokens = True
    lengths = sorted(
        len(reference_tokenizer.encode(text or "", add_special_tokens=False))
        for _, text in rows
    )
    return (
        length_profile(
            length_histogram(with_clashing_columns(documents(spark, rows)), tokenizer)
        ),
        lengths,
    )


def test_profile_aggregates_match_reference_at_every_length(measured):
    profile, lengths = measured

    def build_expected_row(limit):
        over_limit = [length for length in lengths if length > limit]
        fraction_within_limit = (len(lengths) - len(over_limit)) / len(lengths)
        retained_tokens = sum(min(length, limit) for length in lengths)
        return (
            limit,
            lengths.count(limit),
            len(over_limit),
            sum(over_limit),
            fraction_within_limit,
            retained_tokens,
            len(lengths),
            sum(lengths),
        )

    assert sorted(profile.collect()) == [
        build_expected_row(limit) for limit in sorted(set(lengths))
    ]


def test_quantiles(measured):
    profile, lengths = measured
    probabilities = [0.0, 0.01, 0.5, 0.9, 1.0]
    expected = {
        p: lengths[max(math.ceil(p * len(lengths)) - 1, 0)] for p in probabilities
    }
    assert dict(length_quantiles(profile, probabilities).collect()) == expected


def test_truncated_totals_for_limits_between_and_beyond_observed_lengths(measured):
    profile, lengths = measured
    limits = [*range(120), 2048, 10**9]
    expected = [
        (
            limit,
            sum(length > limit for length in lengths),
            sum(min(length, limit) for length in lengths),
        )
        for limit in limits
    ]
    assert sorted(truncated_totals(profile, limits).collect()) == expected


def test_handles_over_a_million_consecutive_spaces(spark, tokenizer):
    assert length_histogram(
        documents(spark, [(1, " " * 1_200_000 + "a")]), tokenizer
    ).collect() == [(1_200_000, 1)]


def test_token_counts_are_consistent_across_text_sizes(tokenizer):
    def count_tokens(text):
        return tokenizer._count(text.encode())

    # Regex engines disagree on whether this recently added Unicode character is a letter.
    line = "a՘'s\n"
    assert count_tokens(line * 100_000) == 100_000 * count_tokens(line)
    for run in (" " * 10_002, "\n" * 20_001, "\n\n \xa0　" * 5_000, "\x1c" * 12_000):
        for text in (run, f"a{run}b", f"{run}'s{run}", f"1{run} !{run}\n"):
            assert count_tokens(text) == len(tokenizer._for_texts.encode_ordinary(text))


def test_empty_input_returns_no_rows(spark, tokenizer):
    profile = length_profile(length_histogram(documents(spark, []), tokenizer))
    assert (
        profile.count()
        == truncated_totals(profile, [8]).count()
        == length_quantiles(profile, [0.5]).count()
        == 0
    )
