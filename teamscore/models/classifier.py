"""Logistic regression whose cost per iteration does not grow with the size of the archive."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, greatest, lit, rint

from teamscore.sources.scratch import materialize

REGULARIZATION = 0.001
TOLERANCE = 1e-4


@dataclass(frozen=True)
class Classifier:
    """A fitted model: for each class, an intercept and a weight for each feature column."""

    intercepts: list[float]
    weights: list[dict[str, float]]

    def with_probabilities(self, df: DataFrame) -> DataFrame:
        """Add ``probability``, an array of softmax class probabilities computed with native column expressions."""
        logits = {
            f"_logit_{label}": sum(
                (col(name) * weight for name, weight in weights.items()), intercept
            )
            for label, (intercept, weights) in enumerate(
                zip(self.intercepts, self.weights, strict=True)
            )
        }
        exp_logits = [exp(col(name) - greatest(*logits)) for name in logits]
        total = sum(exp_logits)
        return (
            df.withColumns(logits)
            .withColumn("probability", array(*(x / total for x in exp_logits)))
            .drop(*logits)
        )


def quantize_feature(value: Column, steps_per_unit: int) -> Column:
    """Round a feature to a grid, so that many examples share each combination of features."""
    return rint(value * steps_per_unit) / steps_per_unit


def fit_classifier(
    examples: DataFrame, feature_columns: list[str], label: Column, classes: int
) -> Classifier:
    """Fit a multinomial logistic regression for labels ``0 .. classes - 1`` on low-cardinality features.

    Identical examples are aggregated into one weighted row in a single pass. This is lossless: every
    example contributes. One all-zero example per class is added as smoothing, so that every class has a
    positive probability even if it is missing from the training data or the data is empty.
    """
    weighted_rows = examples.groupBy(
        *feature_columns, label.cast("long").alias("label")
    ).count()
    smoothing_rows = examples.sparkSession.range(classes, numPartitions=1).select(
        *(lit(0).alias(name) for name in feature_columns),
        col("id").alias("label"),
        lit(1).alias("count"),
    )
    assembler = VectorAssembler(inputCols=feature_columns, outputCol="features")
    regression = LogisticRegression(
        family="multinomial", weightCol="count", regParam=REGULARIZATION, tol=TOLERANCE
    )
    model = regression.fit(
        assembler.transform(materialize(weighted_rows.unionByName(smoothing_rows)))
    )
    return Classifier(
        intercepts=model.interceptVector.toArray().tolist(),
        weights=[
            dict(zip(feature_columns, row, strict=True))
            for row in model.coefficientMatrix.toArray().tolist()
        ],
    )
