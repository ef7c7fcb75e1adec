"""Checkpointed intermediate tables with known row counts, used to choose a safe join strategy."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teamscore.skew.groups import join_skewed_lookup
from teamscore.sources.scratch import materialize_measuring


@dataclass(frozen=True)
class CheckpointedTable:
    """A DataFrame backed by shared storage, with an upper bound on its row count."""

    rows: DataFrame
    count: int

    def select(self, *columns: Column | str) -> CheckpointedTable:
        """Select the given columns, preserving the row count."""
        return CheckpointedTable(self.rows.select(*columns), self.count)

    def attach_to(
        self, df: DataFrame, join_keys: list[str], how: str = "inner"
    ) -> DataFrame:
        """Join this lookup table, which must have one row per key, to a potentially skewed DataFrame.

        The table is broadcast if its row count allows. Otherwise only hot-key rows are broadcast and the rest are shuffled.
        """
        return join_skewed_lookup(df, self.rows, join_keys, how, lookup_rows=self.count)


def checkpoint_table(df: DataFrame) -> CheckpointedTable:
    """Write ``df`` to the cluster's checkpoint directory, counting its rows during the write."""
    checkpointed, metrics = materialize_measuring(df, rows=F.count("*"))
    return CheckpointedTable(checkpointed, metrics["rows"])
