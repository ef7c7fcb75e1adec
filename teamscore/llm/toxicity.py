"""Toxicity scoring with a learned lexicon that tolerates misspellings and distinguishes quotation from abuse.

Spark counts each word's *support* in the toxic and the clean labelled documents. Words with mostly toxic
support become the terms of an :class:`AbuseScanner`, as do stems whose forms are too rare to classify
individually. The fuzzy matches that its automaton finds for a term determine the weights of that term's
misspellings. A small logistic regression then converts the scanner's features for a text into a
probability.
"""

from __future__ import annotations

import math
from collections.abc import Collection
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    concat,
    count_if,
    exp,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    left,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    struct,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)

from teamscore.llm.abuse_scanner import (
    DISGUISED_LETTERS,
    DISGUISES,
    WORD_PATTERN,
    AbuseScanner,
    max_edit_distance,
)
from teamscore.llm.columns import lot
from teamscore.llm.fuzzy_lexicon import SUFFIX_WILDCARD
from teamscore.llm.stored import checkpoint_table
from teamscore.llm.workers import map_text
from teamscore.sources.scratch import materialize, materialize_measuring

# Priors: the odds that a word is abusive, the likelihood ratio of an abusive word in clean texts,
# the match weight at each edit distance, and the regression's intercept and slopes.
PRIOR_ODDS, CLEAN_LIKELIHOOD = 1 / 1000, 0.1
PRIOR_EDIT_WEIGHTS = (1.0, 0.8, 0.5)
PRIOR_COEFFICIENTS = (-4.0, 1.0, 2.0, 1.5)

MIN_TERM_WEIGHT = 0.1

# Approximate overhead per lexicon entry, excluding the word itself.
_BYTES_PER_ENTRY = 64

# The prefix lengths tried as stems, and the minimum ratio of toxic to clean forms for a stem.
STEM_LETTERS, STEM_PURITY = range(4, 9), 5

# A sketch of this size stores a word's first few thousand contexts individually, and estimates larger counts
# to within about 1%.
_SKETCH_BITS = 16

SupportCounts = tuple[float, float]


@dataclass(frozen=True)
class ToxicityModel:
    """A ``scanner`` and the logistic regression ``coefficients`` for its features, intercept first."""

    scanner: AbuseScanner
    coefficients: tuple[float, ...] = PRIOR_COEFFICIENTS

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic.

        Null and empty texts get the minimum score, like any text with no matches.
        """
        features = map_text(self.scanner.features, text, "array<double>")
        intercept, *slopes = self.coefficients
        return 1 / (
            1
            + exp(
                -sum(
                    (features[index] * slope for index, slope in enumerate(slopes)),
                    lit(intercept),
                )
            )
        )

    def findings(self, text: Column) -> Column:
        """Return the matches behind a score as an array of ``position``, ``token`` and context-adjusted ``weight``."""
        return map_text(
            self.scanner.findings,
            text,
            "array<struct<position: int, token: string, weight: double>>",
        )


def train_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    known_terms: Collection[str] = (),
    sample_rows: int = 100_000,
    regression_rows: int = 20_000,
    lexicon_bytes: int = 64 << 20,
) -> ToxicityModel:
    """Fit a model to the texts of at most ``sample_rows`` ids that ``labels_df`` marks as ``toxic`` 1 or 0.

    The regression is fitted on up to ``regression_rows`` of them. Every word with enough support becomes a term,
    regardless of length, and every clean fuzzy match is allowlisted. Both lists are broadcast, so ``ValueError``
    is raised if either exceeds ``lexicon_bytes``. ``known_terms`` must be lowercase and are treated as abusive
    regardless of the labels; a trailing ``*`` marks a stem.

    Null ids and labels are dropped, texts are deduplicated, conflicting labels resolve to toxic, and other columns
    are ignored. If either class is missing, as with empty input, only the known terms are used.
    """
    labelled_df = _sample_labelled_texts(docs_df, labels_df, sample_rows)
    evidence = _gather_evidence(labelled_df, known_terms, lexicon_bytes)

    # Leave each text out of the support counts, so its features resemble those of unseen texts at scoring time.
    def extract_features(label: int) -> DataFrame:
        features = map_text(
            evidence.scanner(without=(label, 1 - label)).features,
            col("text"),
            "array<double>",
        )
        sample_df = labelled_df.where(
            (col("toxic") == label) & (col("rank") < regression_rows)
        )
        return sample_df.select("rank", "toxic", features.alias("features"))

    examples = (
        extract_features(0)
        .union(extract_features(1))
        .distinct()
        .orderBy("rank", "features")
        .take(regression_rows)
    )
    design_matrix = np.array([[1, *row.features] for row in examples]).reshape(
        -1, len(PRIOR_COEFFICIENTS)
    )
    return ToxicityModel(
        evidence.scanner(),
        _fit_logistic_regression(
            design_matrix, np.array([row.toxic for row in examples])
        ),
    )


@dataclass(frozen=True)
class _TermEvidence:
    """Toxic and clean support counts for each term, and for the rare words at each edit distance from it."""

    toxic_likelihood: float
    known_terms: frozenset[str]
    witnesses: dict[tuple[str, int], SupportCounts]
    ordinary: frozenset[str] = frozenset()

    def scanner(self, without: SupportCounts = (0, 0)) -> AbuseScanner:
        """Build a scanner from the evidence, subtracting ``without`` from each entry's support counts."""

        def get_support(
            term: str, edits: int, held_out: SupportCounts
        ) -> SupportCounts:
            toxic, clean = self.witnesses.get((term, edits), (0, 0))
            return max(toxic - held_out[0], 0), max(clean - held_out[1], 0)

        def get_term_weight(term: str, held_out: SupportCounts) -> float:
            log_odds = _log_odds(*get_support(term, 0, held_out), self.toxic_likelihood)
            return (
                1.0 if term in self.known_terms else (1 + math.tanh(log_odds / 2)) / 2
            )

        def get_fuzzy_weight(term: str, edits: int) -> float:
            toxic, clean = get_support(term, edits, without)
            return (
                get_term_weight(term, (0, 0))
                * (toxic + PRIOR_EDIT_WEIGHTS[edits])
                / (toxic + clean + 1 + _prior_clean_support(term))
            )

        terms = sorted(self.known_terms | {term for term, _ in self.witnesses})
        weights = {
            term: (
                get_term_weight(term, without),
                *(
                    get_fuzzy_weight(term, edits + 1)
                    for edits in range(max_edit_distance(term))
                ),
            )
            for term in terms
        }
        return AbuseScanner(weights, self.ordinary)


def _prior_clean_support(term: str) -> int:
    """Return the clean pseudocount for a term's fuzzy matches. Short terms get more, as they resemble benign words."""
    return max(5 - len(term), 0) ** 3


def _log_odds(
    toxic: float | Column, clean: float | Column, toxic_likelihood: float
) -> float | Column:
    """Return the log odds that a word is abusive, given its support counts."""
    return (
        toxic * math.log(toxic_likelihood)
        + clean * math.log(CLEAN_LIKELIHOOD)
        + math.log(PRIOR_ODDS)
    )


def _sample_labelled_texts(
    docs_df: DataFrame, labels_df: DataFrame, sample_rows: int
) -> DataFrame:
    """Sample distinct texts with their ``toxic`` label and a ``rank``; ``rank < n`` selects at most about n rows."""
    binary_labels_df = labels_df.select(
        "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("toxic")
    ).dropna()
    doc_labels = checkpoint_table(
        binary_labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    sample_df = doc_labels.rows.withColumn(
        "rank", lot("doc_id") * doc_labels.count
    ).where(col("rank") < sample_rows)
    texts_df = checkpoint_table(sample_df.orderBy("rank").limit(sample_rows)).attach_to(
        docs_df.select("doc_id", "text"), ["doc_id"]
    )
    return materialize(
        texts_df.groupBy("text").agg(
            F.max("toxic").alias("toxic"), F.min("rank").alias("rank")
        )
    )


def _count_word_support(labelled_df: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` support of each ``word``.

    To stop duplicates and shared passages from inflating it, support is the minimum of a word's number of
    (already distinct) texts and its number of distinct neighbour pairs. The pairs are counted with HyperLogLog,
    which allows partial aggregation before the shuffle and does not saturate.
    """
    words, context = col("words"), col("context")

    def to_context_entry(word: Column, index: Column) -> Column:
        context_hash = xxhash64(get(words, index - 1), get(words, index + 1))
        return struct(word.alias("word"), context_hash.alias("context"))

    # One extra row with a null context per word and text is used to count document frequency.
    def to_document_entry(word: Column) -> Column:
        return struct(word.alias("word"), lit(None).cast("long").alias("context"))

    def count_support(label: int) -> Column:
        has_label = col("toxic") == label
        context_count = hll_sketch_estimate(
            hll_sketch_agg(when(has_label, context), _SKETCH_BITS)
        )
        return least(count_if(has_label & context.isNull()), context_count).cast(
            "double"
        )

    tokenized_df = labelled_df.select(
        "toxic", regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0).alias("words")
    )
    entries = concat(
        transform(words, to_context_entry),
        transform(array_distinct(words), to_document_entry),
    )
    occurrences_df = tokenized_df.select("toxic", inline(entries))
    support_df = occurrences_df.groupBy("word").agg(
        count_support(1).alias("toxic"), count_support(0).alias("clean")
    )
    with_letters_df = support_df.where(col("word").rlike(r"\p{L}"))
    return with_letters_df.withColumn(
        "word", translate("word", DISGUISES, DISGUISED_LETTERS)
    )


def _find_toxic_stems(vocabulary_df: DataFrame) -> DataFrame:
    """Find stems whose forms are almost all toxic, and return them in the ``word`` column.

    Each form contributes one unit of support, split in proportion to its own toxic and clean support.
    A stem ends where its toxic forms diverge, since a shorter one would match more words on the same evidence.
    """
    word = col("word")
    prefix_length = col("letters")
    toxic = col("toxic")
    clean = col("clean")
    prefixes_df = vocabulary_df.withColumn(
        "letters", explode(lit(list(STEM_LETTERS)))
    ).where(length(word) >= prefix_length)
    next_char = when(toxic > clean, substring(word, prefix_length + 1, 1))
    stems_df = prefixes_df.groupBy(
        concat(left(word, prefix_length), lit(SUFFIX_WILDCARD)).alias("word")
    ).agg(
        *(
            F.round(F.sum(col(name) / (toxic + clean)), 6).alias(name)
            for name in ("toxic", "clean")
        ),
        (F.min(next_char) != F.max(next_char)).alias("parts"),
    )
    return stems_df.where(col("parts") & (toxic >= STEM_PURITY * clean)).drop("parts")


def _collect_with_size_limit(entries_df: DataFrame, max_bytes: int) -> list[Row]:
    """Collect rows with a ``word`` column, raising ``ValueError`` if their estimated size exceeds ``max_bytes``."""
    materialized_df, metrics = materialize_measuring(
        entries_df, size=F.sum(octet_length("word") + _BYTES_PER_ENTRY)
    )
    if (metrics["size"] or 0) > max_bytes:
        raise ValueError(
            f"the lexicon needs {metrics['size']} bytes; raise lexicon_bytes or lower sample_rows"
        )
    return materialized_df.collect()


def _gather_evidence(
    labelled_df: DataFrame, known_terms: Collection[str], lexicon_bytes: int
) -> _TermEvidence:
    toxic = col("toxic")
    clean = col("clean")
    support_sums = (F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    is_rare = toxic + clean < 64
    vocabulary_df, totals = materialize_measuring(
        _count_word_support(labelled_df),
        toxic=F.sum(when(is_rare, toxic)),
        clean=F.sum(when(is_rare, clean)),
        any_clean=F.max(clean) > 0,
    )
    toxic_rate = ((totals["toxic"] or 0) + 1) / (
        (totals["toxic"] or 0) + (totals["clean"] or 0) + 2
    )
    likelihood = (1 - CLEAN_LIKELIHOOD * (1 - toxic_rate)) / toxic_rate

    log_odds = _log_odds(toxic, clean, likelihood)
    is_candidate = (
        (toxic >= 2)
        & (log_odds >= math.log(MIN_TERM_WEIGHT))
        & lit(bool(totals["any_clean"]))
    )
    candidates_df = vocabulary_df.unionByName(_find_toxic_stems(vocabulary_df)).where(
        is_candidate
    )
    term_rows = _collect_with_size_limit(
        candidates_df.groupBy("word").agg(*support_sums), lexicon_bytes
    )
    exact_evidence = _TermEvidence(
        likelihood,
        frozenset(known_terms),
        {(row.word, 0): (row.toxic, row.clean) for row in term_rows},
    )

    near_terms = map_text(
        exact_evidence.scanner().near_terms,
        col("word"),
        "array<struct<term: string, edits: int>>",
    )
    matched_df = vocabulary_df.withColumn("near", near_terms)
    misspellings = when(~array_contains("near.term", col("word")), col("near"))
    fuzzy_matches_df = materialize(
        matched_df.select("word", "toxic", "clean", inline(misspellings))
    )

    is_benign = (clean >= 2) & (clean > toxic)
    allowlist_rows = _collect_with_size_limit(
        fuzzy_matches_df.where(is_benign).select("word").distinct(), lexicon_bytes
    )
    misspelling_rows = (
        fuzzy_matches_df.where(~is_benign & (col("edits") > 0))
        .groupBy("term", "edits")
        .agg(*support_sums)
        .collect()
    )
    support = exact_evidence.witnesses | {
        (row.term, row.edits): (row.toxic, row.clean) for row in misspelling_rows
    }
    return replace(
        exact_evidence,
        witnesses=support,
        ordinary=frozenset(row.word for row in allowlist_rows),
    )


def _fit_logistic_regression(
    design_matrix: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression by coordinate descent, with L2 regularization towards the prior.

    Slopes are constrained to be non-negative, so more abuse never lowers the score.
    """
    coefficients = np.array(PRIOR_COEFFICIENTS)
    for _ in range(300):
        for index, column in enumerate(design_matrix.T):
            probs = (1 + np.tanh(design_matrix @ coefficients / 2)) / 2
            gradient = (
                column @ (probs - labels)
                + coefficients[index]
                - PRIOR_COEFFICIENTS[index]
            )
            coefficients[index] -= np.clip(
                gradient / (column**2 @ (probs * (1 - probs)) + 1), -1, 1
            )
            coefficients[1:] = np.maximum(coefficients[1:], 0)
    return tuple(map(float, coefficients))
