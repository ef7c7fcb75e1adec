"""Prune scans of a large table to the key ranges of a small batch."""

from __future__ import annotations

import operator
from functools import cached_property, reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, lit, log2, signum

# Enough to cover a long-running league, the active tournaments and a few outliers.
MAX_RANGES = 4
# IDs are first binned on a logarithmic scale, which yields at most 2,048 bins for 64-bit IDs.
BINS_PER_DOUBLING = 16

# Maps each key column to its (min, max) bounds.
_Range = dict[str, tuple[int, int]]


class KeyRanges:
    """A small set of ranges that cover the keys of a DataFrame.

    Unlike a join, a range predicate is pushed down to the scan, which uses statistics to skip files and
    pages. The first key column must be an ID, and all key columns must hold integers or whole-second timestamps.
    """

    def __init__(self, rows: DataFrame, key: list[str]) -> None:
        self._rows, self._key = rows, key

    @cached_property
    def _ranges(self) -> list[_Range]:
        id_col = col(self._key[0]).cast("double")
        bin_index = signum(id_col) * floor(log2(F.abs(id_col) + 1) * BINS_PER_DOUBLING)
        bounds = [
            array(F.min(name), F.max(name)).cast("array<long>").alias(name)
            for name in self._key
        ]
        bins = self._rows.groupBy(bin_index).agg(*bounds).select(self._key).collect()
        return _merge_adjacent_bins([row.asDict() for row in sorted(bins)], self._key)

    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the key ranges, ignoring any key columns that it does not have."""
        column_types = {field.name: field.dataType for field in df.schema}

        def build_range_predicate(bounds: _Range) -> Column:
            predicates = [
                col(name).between(
                    *(lit(bound).cast(column_types[name]) for bound in bounds[name])
                )
                for name in bounds
                if name in column_types
            ]
            return reduce(operator.and_, predicates)

        return df.where(
            reduce(operator.or_, map(build_range_predicate, self._ranges), lit(False))
        )


def _merge_adjacent_bins(bins: list[_Range], key: list[str]) -> list[_Range]:
    """Merge ascending bins into at most ``MAX_RANGES`` ranges, splitting at the largest ID gaps."""
    if not bins:
        return []
    gaps = {
        index: current[key[0]][0] - previous[key[0]][1]
        for index, (previous, current) in enumerate(pairwise(bins), 1)
    }
    split_indices = sorted(sorted(gaps, key=gaps.get, reverse=True)[: MAX_RANGES - 1])
    bin_groups = [
        bins[start:stop] for start, stop in pairwise([0, *split_indices, len(bins)])
    ]
    return [
        {
            name: (
                min(bounds[name][0] for bounds in group),
                max(bounds[name][1] for bounds in group),
            )
            for name in key
        }
        for group in bin_groups
    ]
