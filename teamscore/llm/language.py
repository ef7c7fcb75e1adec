"""Language identification by averaged hashed subword embeddings and a linear softmax (Joulin et al., 2017)."""

from __future__ import annotations

import math
import sys
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    inline,
    try_element_at,
    when,
    xxhash64,
)

from teamscore.llm.calibration import fit_temperature, softmax
from teamscore.llm.columns import collection_literal, lot
from teamscore.llm.workers import map_text

UNDETERMINED = "und"

BUCKET_BITS = 17
DIMENSIONS = 16
_CHARACTERS_AT_ONCE = 8192

# Gradient steps on random spans per step on the full text. The spans train the model to classify short texts.
_SPANS_PER_FULL_TEXT = 3
# Approximate shuffle buffer size, summed over each example's distinct buckets (64 MB).
_SHUFFLE_BUFFER_BUCKETS = 1 << 23

# Above this many languages the step count is scaled up, since a fixed budget would underfit each language.
_LANGUAGES_SHARING_STEPS = 100

# (label, distinct subword buckets, relative frequency of each bucket)
Example = tuple[int, np.ndarray, np.ndarray]
# (sampling hash of the text, language)
RowKey = tuple[float, str]


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A fitted language classifier of about 8 MB, regardless of training set size.

    ``seen`` marks the buckets observed in training; a text's *familiarity* is the fraction of its subwords in them.
    A prediction is rejected if its score or its familiarity is below the calibrated minimum. The familiarity
    check catches unseen scripts, on which a softmax alone can be confidently wrong.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    seen: np.ndarray
    min_score: float = 0.5
    min_familiarity: float = 0.25

    def identify(self, text: Column) -> Column:
        """Classify the full text, returning a struct of ``lang_pred``, its probability ``score`` and ``rejected``.

        A text that is null or has no letters is labelled ``und`` with score 0 and rejected. If the model has no
        languages, all other texts are also ``und`` but are not rejected. Ties go to the language that
        sorts first.
        """
        return map_text(
            self._predict, text, "lang_pred string, score double, rejected boolean"
        )

    def _predict(self, encoded: bytes) -> tuple[str, float, bool]:
        text = encoded.decode(errors="replace")
        has_no_letters = not any(map(str.isalpha, text))
        if has_no_letters or not self.languages:
            return UNDETERMINED, 0.0, has_no_letters
        hidden, familiarity = self._embed(encoded)
        probabilities = softmax(hidden @ self.output)
        score = float(probabilities.max())
        rejected = score < self.min_score or familiarity < self.min_familiarity
        return self.languages[probabilities.argmax()], score, bool(rejected)

    def _embed(self, encoded: bytes) -> tuple[np.ndarray, float]:
        """Return a text's mean subword embedding and the fraction of its subwords seen in training."""
        embedding_sum = np.zeros(DIMENSIONS)
        subword_count = 0
        seen_count = 0
        for buckets in subword_buckets(encoded.decode(errors="replace")):
            embedding_sum += np.ones(len(buckets), np.float32) @ self.embeddings.take(
                buckets, axis=0
            )
            seen_count += np.count_nonzero(self.seen.take(buckets))
            subword_count += len(buckets)
        return embedding_sum / max(subword_count, 1), seen_count / max(subword_count, 1)


def train_language_model(
    labelled_df: DataFrame,
    sample_rows: int = 10_000,
    steps: int = 24_000,
    false_rejection_rate: float = 0.001,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the full ``text`` and the ``lang`` label of at most ``sample_rows`` rows.

    Sampling is deterministic and stratified, with an equal quota per label. Each label gets at least one row, so
    more labels than ``sample_rows`` raises ``ValueError``. The texts are streamed in a single pass, giving ``steps``
    gradient steps on random spans and a third as many on full texts. Above 100 languages, ``steps`` scales
    proportionally. A fifth of each language's rows is held out to calibrate the scores and to set thresholds
    that reject about ``false_rejection_rate`` of correct predictions.

    Rows with no label or no letters are dropped, duplicate rows count once, and other columns are ignored.
    Empty input gives a model with no languages.
    """
    labelled_df = (
        labelled_df.select("text", "lang").dropna().where(col("text").rlike(r"\p{L}"))
    )
    labelled_df = labelled_df.withColumn("lot", lot("text"))
    languages, train_keys, holdout_keys = _sample_and_split(labelled_df, sample_rows)
    steps = max(steps, steps * len(languages) // _LANGUAGES_SHARING_STEPS)
    repeats = math.ceil(steps / _SPANS_PER_FULL_TEXT / max(len(train_keys), 1))
    rng = np.random.default_rng(seed)

    labels = {language: label for label, language in enumerate(languages)}
    rows = (
        _select_sampled_rows(labelled_df, train_keys)
        .orderBy(xxhash64("lot", "lang"))
        .toLocalIterator(prefetchPartitions=True)
    )
    examples = (
        example
        for row in rows
        for example in _generate_examples(labels[row.lang], row.text, repeats, rng)
    )
    model = _fit_sgd(
        languages,
        _shuffle_examples(examples, rng),
        len(train_keys) * repeats * (_SPANS_PER_FULL_TEXT + 1),
        rng,
    )
    return (
        _calibrate(model, labelled_df, holdout_keys, false_rejection_rate)
        if holdout_keys
        else model
    )


def subword_buckets(text: str) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all character 1- to 4-grams of a text's words, in text order.

    Words are lower-cased runs of letters and marks, and an n-gram may include the word boundary at either
    end. Buckets are yielded in chunks, so memory use does not grow with the text.
    """
    padded = f" {text}   "
    for start in range(0, len(text) + 1, _CHARACTERS_AT_ONCE):
        chunk = padded[start : start + _CHARACTERS_AT_ONCE + 3].encode("utf-32-le")
        codes = _build_word_char_table().take(np.frombuffer(chunk, "<u4"))
        size, in_word = len(codes) - 3, codes != 0
        first = in_word[:size]
        second = in_word[1 : size + 1]
        third = in_word[2 : size + 2]
        buckets = np.empty((size, 4), np.intp)
        hashes = np.uint32(0)
        for offset in range(4):
            hashes = (
                hashes + codes[offset : offset + size] + np.uint32(1)
            ) * np.uint32(0x9E3779B1)
            buckets[:, offset] = hashes >> np.uint32(32 - BUCKET_BITS)
        yield buckets[np.stack([first, first | second, second, second & third], axis=1)]


@cache
def _build_word_char_table() -> np.ndarray:
    """Build a code point lookup table that maps letters and marks to lower case and everything else to 0."""
    characters = map(chr, range(sys.maxunicode + 1))
    lower_codes = (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else 0
        for char in characters
    )
    return np.fromiter(lower_codes, np.uint32)


def _sample_and_split(
    labelled_df: DataFrame, rows: int
) -> tuple[tuple[str, ...], list[RowKey], list[RowKey]]:
    """Draw a sample stratified by language and return the languages, training keys and holdout keys."""
    stats = (
        labelled_df.groupBy("lang")
        .agg(count("*").alias("size"), F.min("lot").alias("first"))
        .take(rows + 1)
    )
    if len(stats) > rows:
        raise ValueError(
            f"there are more than {rows} languages; raise sample_rows so that each gets a row"
        )
    quotas = {
        row.lang: {"share": rows / len(stats) / row.size, "first": row.first}
        for row in stats
    }
    quota = try_element_at(
        collection_literal(quotas, "map<string, struct<share: double, first: double>>"),
        col("lang"),
    )

    # A row's relative position in its language's quota. Sampling in this order includes even the rarest language.
    priority = when(col("lot") == quota["first"], 0.0).otherwise(
        col("lot") / quota["share"]
    )
    sampled_df = labelled_df.select(priority.alias("turn"), "lot", "lang").where(
        col("turn") < 1
    )
    keys_by_lang: dict[str, list[RowKey]] = {}
    for row in sampled_df.distinct().orderBy("turn", "lang").take(rows):
        keys_by_lang.setdefault(row.lang, []).append((row.lot, row.lang))
    languages = tuple(sorted(keys_by_lang))
    train_keys = [
        key
        for language in languages
        for index, key in enumerate(keys_by_lang[language])
        if index % 5 != 4
    ]
    return (
        languages,
        train_keys,
        [key for language in languages for key in keys_by_lang[language][4::5]],
    )


def _select_sampled_rows(labelled_df: DataFrame, keys: list[RowKey]) -> DataFrame:
    """Return one row per sampled key, using a broadcast semi join."""
    key_array = collection_literal(
        [dict(lot=key[0], lang=key[1]) for key in keys],
        "array<struct<lot: double, lang: string>>",
    )
    keys_df = broadcast(labelled_df.sparkSession.range(1).select(inline(key_array)))
    return labelled_df.join(keys_df, ["lot", "lang"], "left_semi").distinct()


def _generate_examples(
    label: int, text: str, repeats: int, rng: np.random.Generator
) -> Iterator[Example]:
    """Yield examples for spans of random position and length, then the full-text example ``repeats`` times."""

    def build_example(unique_buckets: np.ndarray, counts: np.ndarray) -> Example:
        return (
            label,
            unique_buckets.astype(np.int32),
            (counts / counts.sum()).astype(np.float32),
        )

    positions = rng.integers(len(text), size=repeats * _SPANS_PER_FULL_TEXT)
    counts = np.zeros(1 << BUCKET_BITS, np.int32)
    spans_per_chunk = Counter((positions // _CHARACTERS_AT_ONCE).tolist())
    for chunk_index, buckets in enumerate(subword_buckets(text)):
        np.add.at(counts, buckets, np.int32(1))
        for _ in range(spans_per_chunk[chunk_index] if len(buckets) else 0):
            width = min(len(buckets), 16 << rng.integers(6))
            start = rng.integers(len(buckets) - width + 1)
            yield build_example(
                *np.unique(buckets[start : start + width], return_counts=True)
            )
    if len(unique_buckets := np.flatnonzero(counts > 0)):
        yield from [build_example(unique_buckets, counts[unique_buckets])] * repeats


def _shuffle_examples(
    examples: Iterable[Example], rng: np.random.Generator
) -> Iterator[Example]:
    buffer, bucket_count = [], 0
    for example in examples:
        buffer.append(example)
        bucket_count += len(example[1])
        if bucket_count >= _SHUFFLE_BUFFER_BUCKETS:
            yield from map(buffer.__getitem__, rng.permutation(len(buffer)))
            buffer, bucket_count = [], 0
    yield from map(buffer.__getitem__, rng.permutation(len(buffer)))


def _fit_sgd(
    languages: tuple[str, ...],
    examples: Iterable[Example],
    steps: int,
    rng: np.random.Generator,
) -> LanguageModel:
    """Run stochastic gradient descent on up to ``steps`` examples, decaying the learning rate linearly to 0."""
    embeddings = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    seen = np.zeros(1 << BUCKET_BITS, bool)
    output = rng.normal(0, 1, (DIMENSIONS, len(languages))).astype(np.float32)
    for step, (label, buckets, frequencies) in enumerate(examples):
        bucket_embeddings = embeddings.take(buckets, axis=0)
        learning_rate = 1 - step / steps
        hidden = frequencies @ bucket_embeddings
        error = softmax(hidden @ output)
        error[label] -= 1
        embeddings[buckets] = bucket_embeddings - np.outer(
            frequencies, learning_rate * (output @ error)
        )
        output -= np.outer(hidden, 0.05 * learning_rate * error)
        seen[buckets] = True
    return LanguageModel(languages, embeddings, output, seen)


def _calibrate(
    model: LanguageModel,
    labelled_df: DataFrame,
    holdout_keys: list[RowKey],
    false_rejection_rate: float,
) -> LanguageModel:
    """Fit the temperature and rejection thresholds on full holdout texts, embedded on the executors as at inference."""
    features = map_text(
        model._embed, col("text"), "hidden array<double>, familiarity double"
    )
    features_by_hash = dict(
        _select_sampled_rows(labelled_df, holdout_keys)
        .select("lot", features)
        .collect()
    )

    labels = np.array([model.languages.index(language) for _, language in holdout_keys])
    logits = (
        np.array([features_by_hash[text_hash].hidden for text_hash, _ in holdout_keys])
        @ model.output
    )
    # Use two pseudocounts in total: one for each of hundreds of languages would push correct scores below the floor.
    temperature = fit_temperature(logits, labels, smoothing=2 / len(model.languages))
    scores = softmax(logits / temperature).max(axis=1)[logits.argmax(axis=1) == labels]
    familiarity = np.quantile(
        [features_by_hash[text_hash].familiarity for text_hash, _ in holdout_keys],
        false_rejection_rate,
    )
    return replace(
        model,
        output=model.output / temperature,
        min_score=_score_threshold(scores, false_rejection_rate, model.min_score),
        min_familiarity=float(familiarity + model.seen.mean()) / 2,
    )


def _score_threshold(
    scores: np.ndarray, false_rejection_rate: float, floor: float
) -> float:
    """Return the rejection threshold as a conformal quantile of the scores of correct predictions.

    A new correct prediction scores below the k-th lowest of n with probability k / (n + 1). The quantile is
    interpolated between ranks, with ``floor`` at rank 0, so it does not jump as the sample size changes.
    """
    ranked = [floor, *np.sort(scores).clip(floor, 0.9)]
    return float(
        np.interp(false_rejection_rate * len(ranked), np.arange(len(ranked)), ranked)
    )
