"""Test toxicity scoring. The abusive sentences are synthetic test data."""

import math
import random
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from teamscore.llm import fuzzy_lexicon
from teamscore.llm.abuse_scanner import ADDRESSED, QUOTED, REPORTED, context_score
from teamscore.llm.fuzzy_lexicon import FuzzyLexicon
from teamscore.llm.toxicity import (
    _count_word_support,
    _sample_labelled_texts,
    train_toxicity_model,
)
from tests.llm.support import (
    documents,
    frame,
    make_edge_case_texts,
    generate_text,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["dimwit", "blockhead", "nitwit", "numbskull", "buffoon"]


@cache
def edit_distance(left, right):
    if not left or not right:
        return len(left) + len(right)
    transposition_costs = (
        [edit_distance(left[2:], right[2:]) + 1]
        if len(left) > 1 and left[:2] == right[1::-1]
        else []
    )
    substitution_cost = edit_distance(left[1:], right[1:]) + (left[0] != right[0])
    return min(
        substitution_cost,
        edit_distance(left[1:], right) + 1,
        edit_distance(left, right[1:]) + 1,
        *transposition_costs,
    )


short_words = st.text("abc", min_size=1, max_size=6)


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.dictionaries(short_words, st.integers(0, 2), max_size=10),
    st.lists(short_words, max_size=20),
)
def test_automaton_matches_reference_edit_distance(max_edits, words):
    lexicon = FuzzyLexicon(max_edits)
    for word in words:
        distances = {term: edit_distance(term, word) for term in max_edits}
        expected = {
            term: edits for term, edits in distances.items() if edits <= max_edits[term]
        }
        assert dict(lexicon.matches(word)) == expected


@settings(database=None, deadline=None, max_examples=200)
@given(
    st.sets(short_words, max_size=6),
    st.dictionaries(short_words, st.integers(0, 2), max_size=6),
    short_words,
)
def test_stems_match_by_prefix_without_affecting_other_terms(stems, max_edits, word):
    lexicon = FuzzyLexicon(max_edits | {f"{stem}*": 0 for stem in stems})
    expected = dict(FuzzyLexicon(max_edits).matches(word)) | {
        f"{stem}*": 0 for stem in stems if word.startswith(stem)
    }
    assert dict(lexicon.matches(word)) == expected


def test_state_cache_eviction_does_not_change_matches(monkeypatch):
    monkeypatch.setattr(fuzzy_lexicon, "_MOST_STATES", 2)
    lexicon = FuzzyLexicon({"dimwit": 1})
    assert [lexicon.matches(word) for word in ("dimwti", "dim", "dimwit")] == [
        [("dimwit", 1)],
        [],
        [("dimwit", 0)],
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("what a X", 1),
        ("you are a X", ADDRESSED),
        ('the sign read "you are a X", sadly', QUOTED),
        ("they wrote « you X » there", QUOTED * REPORTED),
        ("the word X is rude", REPORTED),
        ('a "fine" X and "more"', 1),
        ('an "unclosed X', 1),
    ],
)
def test_context_scores(text, expected):
    tokens = text.split()
    assert (
        context_score(tokens, next(i for i, token in enumerate(tokens) if "X" in token))
        == expected
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = make_edge_case_texts()
    labels = [(None, 1), (9000, 1), (9001, None), (9004, 0), (9004, 0)]
    for doc_id in range(400):
        words = generate_text(rng.randint(20, 200), doc_id).split() + ["blockheat"] * (
            doc_id % 9 == 1
        )
        words += rng.choices(INSULTS, k=2 + len(words) // 50) * (doc_id % 8 == 0)
        rng.shuffle(words)
        rows.append((doc_id, " ".join(words)))
        labels.append((doc_id, int(doc_id % 8 == 0)))
    rows += [(doc_id, "harmless zebra nitwit buffoon") for doc_id in range(500, 540)]
    labels += [(doc_id, 1) for doc_id in range(500, 540)]
    labels = frame(spark, labels, LABELS_SCHEMA).withColumns(
        dict.fromkeys(("text", "rank", "word", "clean"), lit("extra"))
    )
    return train_toxicity_model(with_clashing_columns(documents(spark, rows)), labels)


def scores(spark, model, texts):
    rows = (
        documents(spark, enumerate(texts))
        .select("doc_id", model.score(col("text")))
        .collect()
    )
    return [score for _, score in sorted(rows)]


def test_learns_lexicon_and_counts_duplicate_texts_once(model):
    assert {
        term for term, weights in model.scanner.weights.items() if weights[0] > 0.5
    } == set(INSULTS)
    assert not {"harmless", "zebra"} & set(model.scanner.weights)
    assert "blockheat" in model.scanner.ordinary


@pytest.mark.parametrize("ending", ["", " {}"], ids=["equal", "numbered"])
def test_heavy_duplication_does_not_add_benign_words_to_lexicon(spark, ending):
    rng = random.Random(0)
    benign_words = sorted(set(generate_text(80, "ordinary").split()))
    texts = [
        rng.choices(benign_words, k=10) + rng.choices(INSULTS, k=2 * (n % 8 == 0))
        for n in range(4000)
    ]
    duplicate_text = " ".join([*benign_words[:10] * 3, "dimwit"])
    texts = [
        *map(" ".join, texts),
        *(duplicate_text + ending.format(i) for i in range(2000)),
    ]
    labels = frame(
        spark,
        [(doc_id, int(doc_id % 8 == 0 or doc_id >= 4000)) for doc_id in range(6000)],
        LABELS_SCHEMA,
    )
    trained_model = train_toxicity_model(documents(spark, enumerate(texts)), labels)
    assert set(trained_model.scanner.weights) == set(INSULTS)
    assert [
        score >= 0.5
        for score in scores(spark, trained_model, [" ".join(benign_words), texts[0]])
    ] == [False, True]


def test_word_support_is_uncapped_minimum_of_text_and_context_counts(spark):
    rows = [
        (f"a{n} often b{n} often c{n % 500} shared end", 1) for n in range(1000)
    ] + [("often shared often", 0)]
    support_df = _count_word_support(
        frame(spark, rows, "text string, toxic int").withColumn(
            "doc_id", F.hash("text")
        )
    )
    actual = support_df.where(col("word").isin("often", "shared")).collect()
    assert sorted(actual) == [("often", 1000, 1), ("shared", 500, 1)]


def test_detects_abuse_across_spelling_variants(spark, model):
    texts = [
        "You DIMWIT, you buffoon!!!",
        "you dimwitt, you bufofon",
        "d1mw!t and numb$kull",
    ]
    texts += [
        "blokhed numbskul nitwlt",
        generate_text(3000, 1) + " you dimwit, you nitwit, you buffoon" * 5,
    ]
    assert all(score >= 0.5 for score in scores(spark, model, texts))


def test_quotations_and_similar_benign_words_are_not_flagged(spark, model):
    texts = [
        'The witness said "you dimwit, you buffoon" in court.',
        "blockheat " * 5,
        generate_text(100, "unseen"),
    ]
    actual = scores(spark, model, texts + [text for _, text in make_edge_case_texts()])
    assert all(0 <= score < 0.5 for score in actual)


def test_scores_match_brute_force(spark, model):
    def compute_reference_score(text):
        def get_word_weight(word):
            candidates = (
                (weights, edit_distance(term, word))
                for term, weights in model.scanner.weights.items()
            )
            return max(
                [
                    0,
                    *(
                        weights[edits]
                        for weights, edits in candidates
                        if edits < len(weights)
                    ),
                ]
            )

        words = text.split()
        word_scores = [
            get_word_weight(word) * context_score(words, i) * (word != "blockheat")
            for i, word in enumerate(words)
        ]
        max_window_score = max(
            sum(word_scores[start : start + 100]) for start in range(len(word_scores))
        )
        features = [
            1,
            *map(
                math.log1p,
                (
                    sum(word_scores),
                    100 * sum(word_scores) / (len(word_scores) + 50),
                    max_window_score,
                ),
            ),
        ]
        return 1 / (
            1
            + math.exp(
                -sum(map(math.prod, zip(model.coefficients, features, strict=True)))
            )
        )

    rng = random.Random(1)
    words = [
        *INSULTS,
        "dimwti",
        "nitwitt",
        "blockheat",
        *["you", "said", "sky", "tea"] * 40,
    ]
    texts = [" ".join(rng.choices(words, k=size)) for size in range(1, 300, 7)]
    assert scores(spark, model, texts) == pytest.approx(
        list(map(compute_reference_score, texts))
    )


def test_conflicting_labels_resolve_to_toxic(spark):
    docs = documents(
        spark, [(1, "one id"), (2, "one text"), (3, "one text"), (4, "clean")]
    )
    labels = frame(spark, [(1, 0), (1, 1), (2, 1), (3, 0), (4, 0)], LABELS_SCHEMA)
    actual = dict(
        _sample_labelled_texts(docs, labels, 10).select("text", "toxic").collect()
    )
    assert actual == {"one id": 1, "one text": 1, "clean": 0}


def test_lexicon_keeps_all_terms_or_raises_when_over_size_limit(spark):
    rng = random.Random(0)
    terms = [
        "".join(rng.choices("bcdfghjlpqvwxz", k=8 if i else 60)) for i in range(6000)
    ]
    toxic_texts = [" ".join(rng.sample(terms, len(terms))) for _ in range(8)]
    clean_texts = [
        " ".join(f"w{word_id}o" for word_id in rng.sample(range(5000), 5000))
        for _ in range(30)
    ]
    docs = documents(spark, enumerate(toxic_texts + clean_texts))
    labels = frame(
        spark,
        [
            (doc_id, int(doc_id < len(toxic_texts)))
            for doc_id in range(len(toxic_texts + clean_texts))
        ],
        LABELS_SCHEMA,
    )
    scanner = train_toxicity_model(docs, labels, regression_rows=2).scanner
    assert [
        token
        for _, token, weight in scanner.findings(" ".join(terms).encode())
        if weight > 0.5
    ] == terms
    with pytest.raises(ValueError, match="raise lexicon_bytes"):
        train_toxicity_model(docs, labels, lexicon_bytes=100_000)


def test_findings_report_position_token_and_weight(spark, model):
    [(position, token, weight)] = (
        spark.range(1).select(model.findings(lit("Oh you Dimwit."))).first()[0]
    )
    assert (position, token, weight) == (2, "dimwit.", pytest.approx(ADDRESSED))


def test_learns_stem_from_word_forms_that_each_occur_once(spark):
    forms = [
        f"plonk{suffix}"
        for suffix in "er ers ish ing ed y erin ista ette oso head face".split()
    ]
    texts = [f"{generate_text(20, doc_id)} {form}" for doc_id, form in enumerate(forms)]
    texts += [
        generate_text(20, doc_id) + " plonkton" * (doc_id % 20 == 0)
        for doc_id in range(len(forms), 200)
    ]
    labels = frame(
        spark,
        [(doc_id, int(doc_id < len(forms))) for doc_id in range(200)],
        LABELS_SCHEMA,
    )
    trained_model = train_toxicity_model(documents(spark, enumerate(texts)), labels)
    actual = scores(
        spark, trained_model, ["what a plonkissimo", "what a plonkton", "what a plon"]
    )
    assert [score >= 0.5 for score in actual] == [True, False, False]


def test_matches_misspellings_in_first_letters_and_short_terms(spark):
    texts = [
        f"{generate_text(10, doc_id)} scam {generate_text(10, -doc_id)}"
        for doc_id in range(5)
    ]
    labels = frame(spark, [(doc_id, 0) for doc_id in range(5)], LABELS_SCHEMA)
    terms = ["idiot", "stupid", "moron", "scum"]
    trained_model = train_toxicity_model(
        documents(spark, enumerate(texts)), labels, known_terms=terms
    )
    # The misspellings are made up for the test.
    misspelled = ["ldiot", "ztupid", "omron", "$tupid", "xmoron", "sc*m", "scuum"]
    findings = trained_model.scanner.findings(" ".join([*misspelled, "scam"]).encode())
    assert [token for _, token, _ in findings] == misspelled
    assert [
        score >= 0.5
        for score in scores(spark, trained_model, ["you ldiot", "you sum it up"])
    ] == [True, False]


def test_known_terms_work_without_labels(spark):
    seeded_model = train_toxicity_model(
        documents(spark, []), frame(spark, [], LABELS_SCHEMA), known_terms=["dimwit"]
    )
    assert [
        score >= 0.5
        for score in scores(spark, seeded_model, ["you dimwitt", "you there", None])
    ] == [True, False, False]
    assert scores(spark, seeded_model, []) == []
