"""Filter tables to the tournaments or matches that a job processes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teamscore.skew import groups
from teamscore.skew.groups import join_skewed_lookup
from teamscore.skew.joins import semi_join, split_by_key_filter
from teamscore.sources.pruning import KeyRanges
from teamscore.sources.scratch import materialize, materialize_measuring
from teamscore.sources.snapshots import Snapshot


class KeySelection:
    """Materialized, distinct ``keys`` and their ``count``, which determines whether they can be broadcast.

    Tables are first pruned by key range, unless ``scattered`` indicates that the keys span the whole table.
    """

    def __init__(self, keys: DataFrame, count: int, scattered: bool = False) -> None:
        self.keys, self.count = keys, count
        self.ranges = None if scattered else KeyRanges(keys, keys.columns[:2])

    @classmethod
    def of(
        cls, df: DataFrame, key_columns: list[str], scattered: bool = False
    ) -> KeySelection:
        """Build a selection from the distinct, non-null keys in ``df``."""
        keys, metrics = materialize_measuring(
            df.select(key_columns).dropna().distinct(), keys=F.count("*")
        )
        return cls(keys, metrics["keys"], scattered)

    def narrow(self, df: DataFrame) -> DataFrame:
        """Apply a key range filter to enable file skipping. The result may include unselected rows."""
        return df if self.ranges is None else self.ranges.narrow(df)

    def rows_of(self, df: DataFrame, sizes: DataFrame | None = None) -> DataFrame:
        """Return only the rows matching the selected keys. See :func:`join_skewed_lookup` for ``sizes``.

        The join needs a shuffle when there are too many match or slot keys to broadcast. In that case the result is
        materialized so that later reads do not repeat the shuffle.
        """
        key_columns = self.keys.columns
        selected_df = join_skewed_lookup(
            self.narrow(df), self.keys, key_columns, "left_semi", self.count, sizes
        )
        return (
            materialize(selected_df)
            if self.count > groups.MOST_BROADCAST_KEYS and len(key_columns) > 1
            else selected_df
        )

    def reduce(
        self, df: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Aggregate the selected rows without shuffling them for a join. The grouping must include the selection key.

        If the keys cannot be broadcast, prefilter with a Bloom filter and run the exact join after aggregating.
        """
        if self.count <= groups.MOST_BROADCAST_KEYS:
            return aggregate(self.rows_of(df))
        candidates_df, _ = split_by_key_filter(self.narrow(df), self.keys)
        return semi_join(aggregate(candidates_df), self.keys, self.keys.columns)

    def rest_of(self, df: DataFrame) -> DataFrame:
        """Return the rows that do not match any selected key."""
        return join_skewed_lookup(
            df, self.keys, self.keys.columns, "left_anti", self.count
        )

    def published(self, snapshot: Snapshot, table_name: str) -> DataFrame:
        """Read the selected rows from a published table."""
        return self.rows_of(snapshot.read(table_name, self.ranges))
