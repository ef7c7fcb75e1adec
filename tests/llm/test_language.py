from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col

from teamscore.llm import language
from teamscore.llm.calibration import fit_temperature, softmax
from teamscore.llm.language import subword_buckets, train_language_model
from tests.llm.support import (
    SYLLABLES,
    documents,
    make_edge_case_texts,
    generate_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(3 + seed % 60, seed, lang), lang)
        for lang in SYLLABLES
        for seed in range(100)
    ]
    rows += [
        (*row, label) for row in make_edge_case_texts() for label in (None, "ka")
    ] + [(1, "12 34", "digits")]
    return train_language_model(
        with_clashing_columns(documents(spark, rows)), steps=4000
    )


def predict_languages(spark, model, texts):
    predictions_df = documents(spark, enumerate(texts)).select(
        "doc_id", model.identify(col("text")).alias("found")
    )
    return [row.found for row in sorted(predictions_df.collect())]


def test_identifies_language_of_unseen_texts(spark, model):
    labels = [lang for lang in SYLLABLES for _ in range(40)]
    texts = [
        generate_text(4 + seed, f"unseen {seed}", lang).title()
        for seed, lang in enumerate(labels)
    ]
    predictions = predict_languages(spark, model, texts)
    assert [pred.lang_pred for pred in predictions] == labels
    assert all(0.5 < pred.score <= 1 and not pred.rejected for pred in predictions)


def test_prediction_uses_full_text(spark, model):
    [prediction] = predict_languages(
        spark,
        model,
        [f"{generate_text(5_000, 1, 'ka')} {generate_text(50_000, 2, 'br')}"],
    )
    assert prediction.lang_pred == "br"


def test_predictions_match_reference_subword_average(spark, model):
    def reference_predict(text):
        padded, counts = f" {text.lower()} ", Counter()
        for ngram in (
            padded[start : start + size]
            for size in (1, 2, 3, 4)
            for start in range(len(padded) - size + 1)
        ):
            if ngram.strip() and " " not in ngram[1:-1]:
                hash_value = 0
                for character in ngram.replace(" ", "\0"):
                    hash_value = (hash_value + ord(character) + 1) * 0x9E3779B1 % 2**32
                counts[hash_value >> 32 - language.BUCKET_BITS] += 1
        hidden = (
            sum(model.embeddings[bucket] * count for bucket, count in counts.items())
            / counts.total()
        )
        probs = softmax(hidden @ model.output)
        return model.languages[probs.argmax()], pytest.approx(probs.max(), abs=1e-4)

    texts = [
        f"{generate_text(n % 5 + 1, n, 'br')} {generate_text(n % 7 + 1, n, 'll')}".title()
        for n in range(30)
    ]
    assert [pred[:2] for pred in predict_languages(spark, model, texts)] == list(
        map(reference_predict, texts)
    )


def test_language_ties_break_alphabetically(spark, model):
    [prediction] = predict_languages(
        spark, replace(model, output=0 * model.output), ["kaki"]
    )
    assert prediction == ("br", pytest.approx(1 / 3), True)


def test_learns_discriminative_features_regardless_of_position(spark):
    # Both classes use 400 words from the same distribution, except for 20 that start 5% into the text.
    def make_text(lang, seed):
        return " ".join(
            [
                generate_text(20, ("opening", seed)),
                generate_text(20, seed, lang),
                generate_text(360, ("rest", seed)),
            ]
        )

    labels = ["br", "ll"] * 10
    rows = [
        (0, make_text(lang, seed), lang) for lang in labels[:2] for seed in range(50)
    ]
    predictions = predict_languages(
        spark,
        train_language_model(documents(spark, rows)),
        [*map(make_text, labels, range(100, 120))],
    )
    assert [pred.lang_pred for pred in predictions] == labels


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = predict_languages(
        spark, model, [None, "", " \n", "12 ½ !?", "́", "😀"]
    )
    assert set(predictions) == {("und", 0.0, True)}


def test_unseen_scripts_are_rejected_but_still_get_a_known_label(spark, model):
    predictions = predict_languages(
        spark, model, ["съешь же ещё этих мягких булок", "今日は良い天気ですね", "ж"]
    )
    assert all(pred.rejected and pred.lang_pred in SYLLABLES for pred in predictions)


def test_model_without_labels_predicts_undetermined(spark):
    untrained_model = train_language_model(documents(spark, []))
    assert predict_languages(spark, untrained_model, ["kaki", "12"]) == [
        ("und", 0.0, False),
        ("und", 0.0, True),
    ]
    assert predict_languages(spark, untrained_model, []) == []


def test_rejection_threshold_is_stable_across_row_counts(spark):
    def fit_threshold(rows_per_lang):
        rows = [
            (seed, generate_text(20, seed, lang), lang)
            for lang in ("ka", "br")
            for seed in range(rows_per_lang)
        ]
        return train_language_model(documents(spark, rows), steps=1000).min_score

    # The holdout sets have 998 and 1,000 rows: just under and just over one expected false rejection.
    assert fit_threshold(2495) == pytest.approx(fit_threshold(2500), abs=0.005)


def test_calibration_uses_full_texts(spark):
    unique_suffixes = [
        " ".join(chr(0x4E00 + 2000 * seed + offset) for offset in range(2000))
        for seed in range(5)
    ]
    texts = [
        f"{generate_text(3000, seed, 'br')} {suffix}"
        for seed, suffix in enumerate(unique_suffixes)
    ]
    trained_model = train_language_model(
        documents(spark, [(0, text, "br") for text in texts]), steps=100
    )
    full_text_coverages = [
        trained_model.seen[np.concatenate(list(subword_buckets(text)))].mean()
        for text in texts
    ]
    assert (
        pytest.approx(2 * trained_model.min_familiarity - trained_model.seen.mean())
        in full_text_coverages
    )


def test_learns_every_label_with_many_rare_classes(spark):
    def make_text(label_index, seed):
        # Each label has its own synthetic four-character alphabet.
        return "".join(
            chr(0x4E00 + 4 * label_index + offset)
            for offset in np.random.default_rng(seed).integers(4, size=40)
        )

    labels = [f"l{i}" for i in range(300)]
    rows = [
        (seed, make_text(i, seed), label)
        for i, label in enumerate(labels)
        for seed in range(8 if i < 256 else 5)
    ]
    trained_model = train_language_model(documents(spark, rows))
    predictions = predict_languages(
        spark, trained_model, [make_text(i, 99) for i in range(300)]
    )
    assert [(pred.lang_pred, pred.rejected) for pred in predictions] == [
        (label, False) for label in labels
    ]


def test_sample_covers_every_label_or_raises_if_too_small(spark):
    docs_df = documents(
        spark,
        [
            (seed, generate_text(9, (n, seed)), f"l{n}")
            for n in range(20)
            for seed in range(1 + n)
        ],
    )
    assert len(train_language_model(docs_df, sample_rows=20, steps=10).languages) == 20
    with pytest.raises(ValueError, match="more than 19 languages"):
        train_language_model(docs_df, sample_rows=19)


def test_chunking_preserves_all_subwords(monkeypatch):
    text = generate_text(50, 0, "br") + ", 7 X"
    [unchunked_buckets] = subword_buckets(text)
    monkeypatch.setattr(language, "_CHARACTERS_AT_ONCE", 7)
    assert np.array_equal(
        np.concatenate(list(subword_buckets(text))), unchunked_buckets
    )
    assert len(next(subword_buckets("ab"))) == len(
        ["a", "b", " a", "ab", "b ", " ab", "ab ", " ab "]
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (5000, 4))
    labels = np.array([rng.choice(4, p=probs) for probs in softmax(logits)])
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
