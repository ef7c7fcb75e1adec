"""Multikey quicksort (Bentley and Sedgewick, 1997) for strings within a single task, using 8-byte symbols."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

_SYMBOL_BYTES = 8


class SortedStrings:
    """Sort order and longest common prefix (LCP) array for byte strings of up to ``width`` bytes.

    Shorter strings are right-padded with zero bytes.
    """

    def __init__(self, strings: Iterable[bytes], width: int) -> None:
        width += -width % _SYMBOL_BYTES
        byte_matrix = np.frombuffer(
            b"".join(string.ljust(width, b"\0") for string in strings), np.uint8
        ).reshape(-1, width)
        self.order = multikey_quicksort(byte_matrix.view(">u8"))
        self._rank = np.empty_like(self.order)
        self._rank[self.order] = np.arange(len(byte_matrix))

        sorted_rows = byte_matrix[self.order]
        mismatches = sorted_rows[1:] != sorted_rows[:-1]
        self.shared = np.insert(
            np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), width), 0, 0
        )

    def classes(self, length: int) -> np.ndarray:
        """Return the 1-based dense rank of each string's ``length``-byte prefix, in input order."""
        return np.cumsum(self.shared < length)[self._rank]


def multikey_quicksort(symbols: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a matrix lexicographically.

    Each range of rows is partitioned three ways around a pivot symbol at the current depth, and only the equal
    partition advances to the next symbol. All unsorted ranges are partitioned together to vectorize the work in NumPy.
    """
    order = np.arange(len(symbols))
    rng = np.random.default_rng(0)
    starts, sizes, depths = np.array([[0], [len(symbols)], [0]])
    while (unsorted := (sizes > 1) & (depths < symbols.shape[1])).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        offsets = np.cumsum(sizes) - sizes
        range_ids = np.repeat(np.arange(len(sizes)), sizes)
        positions = np.arange(len(range_ids)) + (starts - offsets)[range_ids]
        rows = order[positions]
        values = symbols[rows, depths[range_ids]].astype(np.uint64)
        pivots = values[offsets + rng.integers(sizes)][range_ids]
        partitions = (values >= pivots).astype(np.int8) + (values > pivots)

        partition_sizes = np.bincount(
            3 * range_ids + partitions, minlength=3 * len(sizes)
        ).reshape(-1, 3)
        target_partitions = np.repeat(
            np.tile(np.arange(3, dtype=np.int8), len(sizes)), partition_sizes.ravel()
        )
        for partition in range(3):
            order[positions[target_partitions == partition]] = rows[
                partitions == partition
            ]
        starts = (
            starts[:, None] + partition_sizes.cumsum(axis=1) - partition_sizes
        ).ravel()
        sizes = partition_sizes.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order
