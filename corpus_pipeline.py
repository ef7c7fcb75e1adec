"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All but the last
preserve their input columns, including extra ones. Stages accept nulls in any column and duplicate rows,
never truncate text, and return no rows for empty input. The first stage drops null and empty texts.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from teamscore.llm.decontamination import drop_contaminated
from teamscore.llm.language import train_language_model
from teamscore.llm.mixing import cyclic_weights, plan_mix
from teamscore.llm.reports import (
    SOURCE_WEIGHTS,
    held_out_of_language_training,
    read_table,
)
from teamscore.llm.secret_scan import KIND_NAMES, redact_secrets
from teamscore.llm.simhash import drop_near_duplicates
from teamscore.session import build_session
from teamscore.sources.scratch import materialize, own_scratch, short_lived_scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the documents and drop low-confidence, unknown-language and letterless texts."""
    model = train_language_model(docs.where(~held_out_of_language_training()))
    return docs.where(~model.identify(col("text")).rejected)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for the texts that change.

    Hex strings are redacted only when assigned to a secret, so commit hashes and checksums are preserved.
    """
    redacted_text = redact_secrets(col("text"), kinds=KIND_NAMES - {"hex"})
    n_chars = when(redacted_text != col("text"), length(redacted_text)).otherwise(
        col("n_chars")
    )
    return docs.withColumns({"text": redacted_text, "n_chars": n_chars})


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the mix as text chunks that pack into fixed-length blocks when ordered by ``slot`` and ``offset``."""
    return plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS)).excerpts(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents.

    Each stage's output is written to the checkpoint directory as Parquet and read back. The previous
    checkpoint is then deleted, so at most two versions of the corpus are stored at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for _, stage in STAGES:
        with short_lived_scratch(spark):
            stage_df = stage(spark, docs, sf_dir)
            with own_scratch(spark) as checkpoint_dir:
                docs = materialize(stage_df)
        if previous_dir:
            previous_dir.remove()
        previous_dir = checkpoint_dir
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Prepare a training mix from raw documents."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="a new folder for the mix")
    given = parser.parse_args()
    run(build_session(), given.corpus).orderBy("slot", "offset").write.parquet(
        given.out
    )
