"""Predict which newly entered scores are likely to be amended.

A typo tends to produce a value that is rare in bridge, unique on the deal, or close to the field's
scores except for its sign or one digit. Features are computed from first entries only.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    greatest,
    isnull,
    least,
    lit,
    log10,
    log2,
    min_by,
    sqrt,
    when,
)

from teamscore.functions.clock import timestamp_literal
from teamscore.keys import DEAL_KEY, SLOT_KEY
from teamscore.models.classifier import fit_classifier, quantize_feature
from teamscore.operators.boards import filter_entered_scores
from teamscore.operators.field import with_field_stats
from teamscore.operators.quality import MAX_SCORE, SCORE_STEP
from teamscore.skew.groups import find_large_groups
from teamscore.skew.joins import join_lookup
from teamscore.sources.scratch import materialize, materialize_measuring

# A score magnitude is rare if it occurs in fewer than one in this many first entries.
RARE_ONE_IN = 1_000


def get_first_entries(events: DataFrame) -> DataFrame:
    """Return each slot's first event unless its score is null, flagging whether a later event ``amended`` it."""
    score = col("score")
    slots = events.groupBy(SLOT_KEY).agg(
        F.min("seq").alias("seq"),
        min_by(score, "seq").alias("score"),
        min_by("received_at", "seq").alias("received_at"),
        (bool_or(isnull(score)) | (F.min(score) != F.max(score))).alias("amended"),
    )
    return filter_entered_scores(slots)


def amendment_risk(events: DataFrame, learn_before: datetime) -> DataFrame:
    """Train on first entries received before ``learn_before`` and predict the ``risk`` of those from then on."""
    entries, metrics = materialize_measuring(
        get_first_entries(events).withColumn(
            "magnitude", F.abs(col("score").cast("long"))
        ),
        entries=F.count("*"),
    )
    inverse_frequencies = entries.groupBy("magnitude").agg(
        (metrics["entries"] / F.count("*")).alias("one_in")
    )
    features = _build_features()
    entries_with_stats = with_field_stats(entries, find_large_groups(entries, DEAL_KEY))
    examples = materialize(
        join_lookup(
            entries_with_stats, inverse_frequencies, ["magnitude"], "left"
        ).withColumns(features)
    )

    is_training = col("received_at") < timestamp_literal(learn_before)
    classifier = fit_classifier(
        examples.where(is_training), list(features), col("amended"), classes=2
    )
    return classifier.with_probabilities(examples.where(~is_training)).select(
        "seq", *SLOT_KEY, "score", "amended", col("probability")[1].alias("risk")
    )


def _build_features() -> dict[str, Column]:
    equal_count = col("equal")
    is_unique = col("equal") == 0

    def field_share_feature(count: Column) -> Column:
        return quantize_feature(sqrt(count / greatest("field_size", lit(1))), 4)

    def zero_unless_unique(value: Column) -> Column:
        return when(is_unique, value).otherwise(0)

    return {
        "impossible": (
            (col("magnitude") % SCORE_STEP != 0) | (col("magnitude") > MAX_SCORE)
        ).cast("int"),
        "rare": (col("one_in") > RARE_ONE_IN).cast("int"),
        "rarity": quantize_feature(log10(least("one_in", lit(RARE_ONE_IN))), 2),
        "alone": is_unique.cast("int"),
        "support": quantize_feature(log2(least(equal_count + 1, lit(8))), 1),
        "mirrored_share": field_share_feature(col("mirrored")),
        "opposed_share": field_share_feature(col("opposed")),
        "alone_among": zero_unless_unique(
            quantize_feature(log2(col("field_size") + 1), 1)
        ),
        "alone_but_near": zero_unless_unique(field_share_feature(col("tied"))),
    }
