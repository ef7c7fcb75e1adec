"""Licence detection using a paragraph classifier whose predictions are confirmed against templates.

The classifier is a multinomial logistic regression on binary unigram and bigram features. It is trained on
a bounded set of examples and then compiled into a column expression, so scanning a corpus is a single
projection of built-in functions: no Python on the executors, no join and no shuffle.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    concat,
    crc32,
    exp,
    get,
    inline,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from teamscore.llm.calibration import fit_temperature, softmax
from teamscore.llm.columns import collection_literal, lot
from teamscore.llm.licence_catalogue import (
    NEGATION_BIGRAMS,
    FAMILIES,
    GRANT_BIGRAMS,
    MENTION_FORMS,
    NOTICE_FORMS,
    ORDINARY_PROSE,
    OTHER_LICENCES,
)

PROSE = "prose"
UNKNOWN = "unknown"
PROPRIETARY = "proprietary"
CLASSES = (PROSE, UNKNOWN, *FAMILIES)

# A paragraph ends at a line with only whitespace, comment markers or horizontal rules. It also ends after a line
# that ends a sentence, unless the next starts in lower case. Other newlines are treated as line wrapping.
PARAGRAPH_BREAK_PATTERN = (
    r"\n(?:[ \t\r\f#*/=-]*+\n|(?<=[.!?]\r?\n)(?![ \t#*/]{0,8}\p{Ll}))"
)
_WORD_PATTERN = "[a-z0-9]+"

# Maximum number of words in a heading besides the licence name, such as a version and a date.
HEADING_WORDS = 8

# N-grams made up only of these words are dropped, which leaves most paragraphs with very few features.
_STOP_WORDS = frozenset(
    "a an and are as at be by for from has have in is it of on or that the this to was we with you".split()
)
_VARIANTS_PER_CLASS = 400
_RANDOM_NEGATIVE_EXAMPLES = 3_000

NGrams = frozenset[str]


class _Example(NamedTuple):
    grams: NGrams
    label: int
    held_out: bool


@dataclass(frozen=True, eq=False)
class LicenceModel:
    """Calibrated per-n-gram ``weights`` and a ``bias``, each with one value per class in :data:`CLASSES`.

    The model size is fixed by the catalogue. A family is assigned only at or above ``min_probability``.
    """

    weights: Mapping[str, Sequence[float]]
    bias: Sequence[float]
    min_probability: float

    def notices(self, text: Column, min_similarity: float = 0.75) -> Column:
        """Return an array with one struct per paragraph that is more likely a licence notice than prose.

        Each struct holds the zero-based ``paragraph`` index, the ``predicted`` class, its ``probability``, and
        ``similarity``: the highest fraction of a template's n-grams found in the paragraph, across that class's
        templates. A licence name template applies only to headings or paragraphs with a grant phrase, and never
        to those with a negation. ``family`` is the prediction if both thresholds are met, otherwise ``unknown``.
        """
        lookup_weights = _build_ngram_lookup(self.weights)
        templates = collection_literal(
            _build_templates(),
            "map<string, array<struct<grams: array<string>, name_words: int>>>",
        )
        grants, negations = (
            collection_literal(bigrams, "array<string>")
            for bigrams in (GRANT_BIGRAMS, NEGATION_BIGRAMS)
        )

        def add_logits(paragraph: Column) -> Column:
            def add_weights(logits: Column, ngram: Column) -> Column:
                return zip_with(
                    logits, lookup_weights(ngram), lambda logit, weight: logit + weight
                )

            bias = collection_literal(self.bias, "array<double>")
            return paragraph.withField(
                "logits", aggregate(paragraph.grams, bias, add_weights)
            )

        def compute_probability(logits: Column, logit: Column) -> Column:
            return 1 / aggregate(logits, lit(0.0), lambda acc, x: acc + exp(x - logit))

        def predict(paragraph: Column) -> Column:
            licence_logits = F.slice(paragraph.logits, 2, len(CLASSES) - 1)
            predicted = collection_literal(CLASSES, "array<string>")[
                array_position(licence_logits, array_max(licence_logits))
            ]

            def compute_similarity(template: Column) -> Column:
                is_heading = paragraph.words <= template.name_words + HEADING_WORDS
                has_grant, has_negation = (
                    arrays_overlap(paragraph.grams, bigrams)
                    for bigrams in (grants, negations)
                )
                containment = size(
                    array_intersect(template.grams, paragraph.grams)
                ) / size(template.grams)
                return when(
                    template.name_words.isNull()
                    | ((is_heading | has_grant) & ~has_negation),
                    containment,
                )

            similarities = transform(
                try_element_at(templates, predicted), compute_similarity
            )
            return struct(
                paragraph.number.alias("paragraph"),
                predicted.alias("predicted"),
                compute_probability(paragraph.logits, array_max(licence_logits)).alias(
                    "probability"
                ),
                coalesce(array_max(similarities), lit(0.0)).alias("similarity"),
            )

        def assign_family(notice: Column) -> Column:
            is_confirmed = (notice.probability >= self.min_probability) & (
                notice.similarity >= min_similarity
            )
            return notice.withField(
                "family", when(is_confirmed, notice.predicted).otherwise(UNKNOWN)
            )

        scored = transform(
            _extract_paragraph_features(text, lookup_weights), add_logits
        )
        candidates = F.filter(
            scored,
            lambda paragraph: compute_probability(paragraph.logits, paragraph.logits[0])
            < 0.5,
        )
        return transform(transform(candidates, predict), assign_family)


def scan_licences(
    docs_df: DataFrame, model: LicenceModel, min_similarity: float = 0.75
) -> DataFrame:
    """Return ``doc_id``, ``family``, ``families`` and the detected ``notices`` for every row of ``docs_df``.

    ``families`` lists the notices' distinct families, sorted. ``family`` is chosen by weighted vote: each confirmed
    notice is weighted by its probability, and the first open licence notice, usually a title or header, counts
    triple. Any open licence outranks ``proprietary``, since open licences also reserve rights, and ties go to the
    first entry in ``families``. ``family`` is ``unknown`` if no notice is confirmed, and null if there are no
    notices, as with null or empty text.

    Long texts are not truncated, duplicate rows are preserved, ids may be null, and other columns are ignored.
    Empty input gives an empty result.
    """
    first_open_family = get(
        F.filter("notices.family", lambda family: ~family.isin(UNKNOWN, PROPRIETARY)), 0
    )

    def build_sort_key(family: Column, index: Column) -> Column:
        probabilities = F.filter("notices", lambda notice: notice.family == family)[
            "probability"
        ]
        votes = aggregate(
            probabilities,
            when(first_open_family == family, 2 * probabilities[0]).otherwise(0.0),
            lambda acc, x: acc + x,
        )
        return struct(
            family != UNKNOWN,
            family != PROPRIETARY,
            votes,
            -index,
            family.alias("family"),
        )

    notices_df = docs_df.select(
        "doc_id", model.notices(col("text"), min_similarity).alias("notices")
    )
    families = sort_array(array_distinct("notices.family"))
    family = array_max(transform(families, build_sort_key)).family
    return notices_df.select(
        "doc_id", family.alias("family"), families.alias("families"), "notices"
    )


def train_licence_model(
    docs_df: DataFrame, sample_rows: int = 2_000, seed: int = 0
) -> LicenceModel:
    """Train the classifier on perturbed catalogue notices, with prose from the corpus as negative examples.

    The prose sample has at most ``sample_rows`` distinct paragraphs from about as many documents, excluding
    those that resemble a notice. A quarter of the texts is first held out to fit the temperature and a
    probability threshold with a false positive rate of at most 1% on paragraphs that belong to no family.
    """
    return _fit(
        _sample_prose(docs_df, _build_vocabulary(), sample_rows),
        np.random.default_rng(seed),
    )


def _fit(prose: list[NGrams], rng: np.random.Generator) -> LicenceModel:
    vocabulary = _build_vocabulary()
    examples = [*_generate_prose_examples(prose, vocabulary, rng)]
    examples += _generate_catalogue_examples(
        _build_class_texts(), [example.grams for example in examples], rng
    )
    mentions = (
        form.format(name)
        for wording in FAMILIES.values()
        for name in wording.names
        for form in MENTION_FORMS
    )
    examples += (
        _Example(_extract_ngrams(_tokenize(text)), CLASSES.index(PROSE), held_out=False)
        for text in mentions
    )

    feature_index = {ngram: index for index, ngram in enumerate(vocabulary)}
    features = np.zeros((len(examples), len(vocabulary) + 1), bool)
    for row, example in zip(features, examples):
        row[
            [
                -1,
                *(
                    feature_index[ngram]
                    for ngram in example.grams
                    if ngram in feature_index
                ),
            ]
        ] = True
    labels = np.array([ex.label for ex in examples])
    held_out = np.array([ex.held_out for ex in examples])

    logits = features[held_out] @ _fit_logistic_regression(
        features[~held_out], labels[~held_out], rng
    )
    temperature = fit_temperature(logits, labels[held_out])
    negative_scores = softmax(logits / temperature)[
        labels[held_out] <= CLASSES.index(UNKNOWN), 2:
    ].max(axis=1)
    *weights, bias = np.round(
        _fit_logistic_regression(features, labels, rng) / temperature, 3
    ).tolist()
    return LicenceModel(
        dict(zip(vocabulary, weights)),
        bias,
        max(0.5, float(np.quantile(negative_scores, 0.99))),
    )


def _generate_prose_examples(
    sample: list[NGrams], vocabulary: list[str], rng: np.random.Generator
) -> Iterator[_Example]:
    """Yield negative examples from the sampled paragraphs and from random sets of vocabulary unigrams.

    The random sets stand in for prose that uses the same words as notices, but not consecutively.
    """
    unigrams = [ngram for ngram in vocabulary if " " not in ngram]
    random_negatives = [
        frozenset(rng.choice(unigrams, rng.integers(1, 7)).tolist())
        for _ in range(_RANDOM_NEGATIVE_EXAMPLES)
    ]
    for index, ngrams in enumerate(sample + random_negatives):
        yield _Example(ngrams, CLASSES.index(PROSE), held_out=index % 4 == 3)


def _generate_catalogue_examples(
    class_texts: list[list[str]], prose: list[NGrams], rng: np.random.Generator
) -> Iterator[_Example]:
    """Yield class-balanced examples: each text once unchanged, then perturbed variants mixed with prose."""
    for label, texts in enumerate(class_texts):
        for variant in range(_VARIANTS_PER_CLASS):
            index = variant % len(texts)
            is_augmented = variant >= len(texts)
            words = (
                _perturb_words(_tokenize(texts[index]), rng)
                if is_augmented
                else _tokenize(texts[index])
            )
            context = prose[rng.integers(len(prose))] if is_augmented else frozenset()
            yield _Example(
                _extract_ngrams(words) | context,
                label,
                held_out=(index + index // len(NOTICE_FORMS)) % 4 == 3,
            )


def _perturb_words(words: list[str], rng: np.random.Generator) -> list[str]:
    """Crop long passages to a random span, then drop each word with 5% probability."""
    num_cropped = rng.integers(len(words) - 6) if len(words) > 20 else 0
    start = rng.integers(num_cropped + 1)
    return [
        word
        for word in words[start : start + len(words) - num_cropped]
        if rng.random() > 0.05
    ]


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.lower())


def _extract_ngrams(words: Sequence[str]) -> NGrams:
    ngrams = [*zip(words), *zip(words, words[1:])]
    return frozenset(
        " ".join(ngram) for ngram in ngrams if not _STOP_WORDS.issuperset(ngram)
    )


def _build_class_texts() -> list[list[str]]:
    """Build the training texts for each class.

    Passages are repeated once per notice form to weigh as much as names. Long names are also added as headings.
    """
    notices = [
        [
            *passages * len(NOTICE_FORMS),
            *(form.format(name) for name in names for form in NOTICE_FORMS),
            *[name for name in names if len(_tokenize(name)) > 2] * 3,
        ]
        for names, passages in (OTHER_LICENCES, *FAMILIES.values())
    ]
    return [list(ORDINARY_PROSE), *notices]


def _build_vocabulary() -> list[str]:
    texts = [
        *MENTION_FORMS,
        *(text for class_texts in _build_class_texts() for text in class_texts),
    ]
    return sorted(
        {*GRANT_BIGRAMS, *NEGATION_BIGRAMS}.union(
            *(_extract_ngrams(_tokenize(text)) for text in texts)
        )
    )


def _build_templates() -> dict[str, list[dict[str, object]]]:
    """Build an n-gram template for each name and passage, keyed by family. ``name_words`` is set only for names."""

    def build_template(text: str, is_name: bool) -> dict[str, object]:
        return {
            "grams": sorted(_extract_ngrams(_tokenize(text))),
            "name_words": len(_tokenize(text)) if is_name else None,
        }

    return {
        family: [
            build_template(text, text in wording.names)
            for text in wording.names + wording.passages
        ]
        for family, wording in FAMILIES.items()
    }


def _build_ngram_lookup(
    table: Mapping[str, Sequence[float]],
) -> Callable[[Column], Column]:
    """Build a function that looks up an n-gram in ``table``, returning null if it is missing.

    Spark map lookups are linear scans, so the table is hash-bucketed into many small maps.
    """
    buckets: list[dict[str, Sequence[float]]] = [{} for _ in table]
    for ngram, values in table.items():
        buckets[zlib.crc32(ngram.encode()) % len(buckets)][ngram] = values
    maps = collection_literal(buckets, "array<map<string, array<double>>>")
    return lambda ngram: try_element_at(
        maps[crc32(ngram.cast("binary")) % len(buckets)], ngram
    )


def _extract_paragraph_features(
    text: Column, lookup_ngram: Callable[[Column], Column]
) -> Column:
    """Return each paragraph's index (``number``), word count (``words``) and distinct in-vocabulary ``grams``.

    Paragraphs with no in-vocabulary n-grams are dropped.
    """

    def build_features(words: Column, paragraph_index: Column) -> Column:
        bigrams = transform(
            words, lambda word, index: concat(word, lit(" "), get(words, index + 1))
        )
        in_vocab = (
            F.filter(ngrams, lambda ngram: lookup_ngram(ngram).isNotNull())
            for ngrams in (words, bigrams)
        )
        return struct(
            paragraph_index.alias("number"),
            size(words).alias("words"),
            array_union(*in_vocab).alias("grams"),
        )

    paragraphs = split(coalesce(text, lit("")), PARAGRAPH_BREAK_PATTERN)
    words = transform(
        paragraphs,
        lambda paragraph: regexp_extract_all(lower(paragraph), lit(_WORD_PATTERN), 0),
    )
    return F.filter(
        transform(words, build_features), lambda paragraph: size(paragraph.grams) > 0
    )


def _sample_prose(
    docs_df: DataFrame, vocabulary: Sequence[str], sample_rows: int
) -> list[NGrams]:
    """Return the n-grams of sampled paragraphs that share at most one bigram with the catalogue notices."""
    sampled_df = docs_df.select("text").where(
        lot("text") < sample_rows / max(docs_df.count(), 1)
    )
    paragraphs_df = sampled_df.select(
        inline(
            _extract_paragraph_features(
                col("text"), _build_ngram_lookup(dict.fromkeys(vocabulary, ()))
            )
        )
    )
    distinct_df = paragraphs_df.select(sort_array("grams").alias("grams")).distinct()
    sample = [
        frozenset(row.grams)
        for row in distinct_df.orderBy(lot("grams")).take(sample_rows)
    ]
    notice_bigrams = {
        ngram
        for texts in _build_class_texts()[1:]
        for text in texts
        for ngram in _extract_ngrams(_tokenize(text))
        if " " in ngram
    }
    return [
        frozenset(),
        *(ngrams for ngrams in sample if len(ngrams & notice_bigrams) < 2),
    ]


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Fit a multinomial logistic regression with light L2 regularization, using mini-batch AdaGrad."""
    weights = np.zeros((features.shape[1], len(CLASSES)), np.float32)
    squared_gradient_sum = np.full_like(weights, 1e-4)
    for _ in range(20):
        for batch in np.array_split(
            rng.permutation(len(labels)), len(labels) // 128 + 1
        ):
            inputs = features[batch].astype(np.float32)
            errors = softmax(inputs @ weights)
            errors[np.arange(len(batch)), labels[batch]] -= 1
            gradient = inputs.T @ errors / len(batch) + 1e-4 * weights
            squared_gradient_sum += gradient**2
            weights -= 0.5 * gradient / np.sqrt(squared_gradient_sum)
    return weights.astype(float)
