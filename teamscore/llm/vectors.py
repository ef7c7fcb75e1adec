"""Normalization and lattice hashing of vector columns on the executors."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from teamscore.llm.lattice import LatticeHash


def normalize_rows(vectors: pa.ListArray) -> np.ndarray:
    """Return equal-length vectors as L2-normalized rows. Scaling by the largest magnitude first avoids overflow."""
    matrix = (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(float)
        .reshape(len(vectors), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix


def map_unit_vectors(
    func: Callable[[np.ndarray], np.ndarray], vector: Column, output_dim: int
) -> Column:
    """Map each finite, non-zero vector to an array of ``output_dim`` longs.

    ``func`` receives a matrix whose rows are unit vectors of the same dimension.
    """

    def process_batch(vectors: pa.Array) -> pa.Array:
        dims = vectors.value_lengths().to_numpy()
        values = np.empty((len(vectors), output_dim), np.int64)
        for dim in np.unique(dims):
            values[dims == dim] = func(normalize_rows(vectors.filter(dims == dim)))
        return pa.FixedSizeListArray.from_arrays(values.ravel(), output_dim).cast(
            pa.list_(pa.int64())
        )

    return arrow_udf(process_batch, "array<long>")(vector)


def cell_codes(vector: Column, hashing: LatticeHash) -> Column:
    """Return the cells that a vector probes, ordered by hash table, with each table's home cell first."""

    def compute_cells(unit_vectors: np.ndarray) -> np.ndarray:
        return np.hstack(
            [hashing.cells(unit_vectors, table) for table in range(hashing.tables)]
        )

    return map_unit_vectors(
        compute_cells, vector, hashing.tables * hashing.cells_per_table
    )
