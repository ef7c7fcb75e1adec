"""Test helpers for building small corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": "ka ki ku ta to mi mo na ra su".split(),
    "br": "brot schen ung ver ig eit ach zu ö ei".split(),
    "ll": "lla ción que dos ñe pe vi ado es í".split(),
}

# Column names that the operators use internally.
CLASHING_NAMES = (
    "count score fingerprint node member leader leads row found digest size copy document words word weight "
    "toxic rank lot host path rule verdict family notices n_tokens spans first root links slot block _bucket "
    "point draw cluster distance content runs kept start conversation part turns audit cost"
).split()


def generate_text(num_words: int, seed: object, language: str = "ka") -> str:
    """Generate random words in a synthetic language."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) tuples with optional language and source."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return frame(
        spark,
        [(*row, None if row[1] is None else len(row[1])) for row in padded_rows],
        DOCUMENTS_SCHEMA,
    )


def frame(spark: SparkSession, rows: Sequence[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame with three partitions."""
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 3), schema)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a string column for every name that could collide with an operator's internal columns."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CLASHING_NAMES))


def make_edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank and very long texts, a duplicate row, a duplicate ID and null IDs."""
    duplicate_row = (9004, generate_text(30, "repeated"))
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\n\x0b\x0c\r"),
        (9003, generate_text(70_000, "long")),
        duplicate_row,
        duplicate_row,
        (9004, generate_text(30, "same id")),
        (None, generate_text(30, "no id")),
        (None, None),
        (9005, "x" * 50_000),
        (9006, "𝔘nicode \x00 İß   😀"),
    ]


def to_multiset(df: DataFrame) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in df.collect()
    )


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the smallest node index in each node's connected component, using label propagation."""
    component_ids = list(range(num_nodes))
    edges = list(edges)
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if component_ids[src] != component_ids[dst]:
                component_ids[src] = component_ids[dst] = min(
                    component_ids[src], component_ids[dst]
                )
                changed = True
    return component_ids


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
