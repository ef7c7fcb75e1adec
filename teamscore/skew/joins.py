"""Join helpers that keep tasks balanced when join keys are skewed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

_DIGEST = "_key_digest"

# Size, in 64-bit words, of the Bloom filter used when a key set is too large to broadcast.
FILTER_WORDS = 1 << 20


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: list[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with one row per key, allowing hot keys to be split across tasks.

    Spark broadcasts the lookup if it estimates it to be small. Otherwise adaptive query execution (AQE)
    splits skewed partitions, but only if both inputs come directly from a shuffle and nothing downstream
    relies on the join's partitioning. Adding a hash of the key to the join key guarantees both without
    changing the result: no aggregation before or after the join shares that partitioning.
    """
    # Equal values of different types hash differently, so exclude columns with mismatched types.
    same_type_cols = [
        name
        for name in key
        if rows.schema[name].dataType == lookup.schema[name].dataType
    ]
    key_hash = F.hash(lit(0), *same_type_cols)
    return (
        rows.withColumn(_DIGEST, key_hash)
        .join(lookup.withColumn(_DIGEST, key_hash), [*key, _DIGEST], how)
        .drop(_DIGEST)
    )


def split_by_key_filter(
    rows: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches with a Bloom filter, without shuffling them."""
    key_hash = xxhash64(
        *(col(field.name).try_cast(field.dataType) for field in keys_df.schema)
    )
    word_index = pmod(shiftright(key_hash, 6), lit(FILTER_WORDS))
    bit_index = key_hash.bitwiseAND(63).cast("int")
    mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bloom_df = broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (getbit("_bits", bit_index) == 1)
    return rows.join(bloom_df, might_contain, "left_semi"), rows.join(
        bloom_df, might_contain, "left_anti"
    )


def force_shuffle_join(rows: DataFrame) -> DataFrame:
    """Force a sort-merge join. Scores compress so well that Spark mistakes millions of rows for a small table."""
    return rows.hint("merge")


def semi_join(rows: DataFrame, keys_df: DataFrame, key: list[str]) -> DataFrame:
    """Return the rows whose key is in ``keys_df``, which must have one row per key."""
    return join_lookup(rows, keys_df, key, "left_semi")


def anti_join(rows: DataFrame, keys_df: DataFrame, key: list[str]) -> DataFrame:
    """Return the rows whose key is not in ``keys_df``, which must have one row per key."""
    return join_lookup(rows, keys_df, key, "left_anti")
