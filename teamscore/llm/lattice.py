"""Locality-sensitive hashing (LSH) of unit vectors into cells of the E8 lattice."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np

_VECTORS_PER_BATCH = 512
_TRIAL_PAIRS = 20_000


@dataclass(frozen=True)
class LatticeHash:
    """LSH tables that each project a unit vector to ``blocks * 8`` dimensions and decode each block in E8.

    Projections are scaled so that two vectors with cosine similarity ``threshold`` differ by about ``spread`` in
    each coordinate. More blocks or a wider spread separate unrelated vectors better, but require more tables.
    """

    threshold: float
    tables: int
    blocks: int
    spread: float
    seed: int

    @classmethod
    def for_recall(
        cls,
        threshold: float,
        recall: float = 0.99,
        blocks: int = 3,
        spread: float = 0.15,
        seed: int = 0,
    ) -> LatticeHash:
        """Create a hash with enough tables to find a pair at exactly the threshold with probability ``recall``.

        After a Gaussian projection, the collision probability depends only on the pair's distance, so it is
        estimated from random points and holds for any data. Closer pairs have higher recall.
        """
        if not (0 < threshold < 1 and 0 < recall < 1):
            raise ValueError("threshold and recall must lie strictly between 0 and 1")
        single_table = cls(threshold, 1, blocks, spread, seed)
        rng = np.random.default_rng(seed)
        points = rng.uniform(0, 2, (_TRIAL_PAIRS, blocks, 8))
        home_cells = single_table._cells_at(
            points + rng.normal(0, spread, points.shape)
        )[..., :1]
        collision_prob = ((single_table._cells_at(points) == home_cells).sum() + 1) / (
            _TRIAL_PAIRS + 2
        )
        return replace(
            single_table,
            tables=math.ceil(math.log1p(-recall) / math.log1p(-collision_prob)),
        )

    @classmethod
    def for_rows(
        cls,
        threshold: float,
        num_rows: int,
        max_collisions: float = 10,
        recall: float = 0.99,
    ) -> LatticeHash:
        """Like :meth:`for_recall`, but add blocks to limit collisions among ``num_rows`` unrelated vectors.

        The target is at most ``max_collisions`` per vector. Each extra block nearly doubles the table count and
        supports about 25 times as many rows at a threshold of 0.93.
        """
        hashing = cls.for_recall(threshold, recall)
        while num_rows * hashing.collision_rate(cosine=0) > max_collisions:
            finer = cls.for_recall(threshold, recall, hashing.blocks + 1)
            if finer.collision_rate(cosine=0) >= hashing.collision_rate(
                cosine=0
            ) or finer.tables > math.isqrt(num_rows):
                break
            hashing = finer
        return hashing

    def collision_rate(self, cosine: float) -> float:
        """Estimate how many tables two vectors with this cosine similarity collide in. Blocks are independent."""
        rng = np.random.default_rng(self.seed)
        single_block = replace(self, blocks=1)
        points = rng.uniform(0, 2, (_TRIAL_PAIRS, 1, 8))
        perturbed = points + rng.normal(
            0,
            self.spread * math.sqrt((1 - cosine) / (1 - self.threshold)),
            points.shape,
        )
        p_home, p_neighbour = (
            single_block._cells_at(points) == single_block._cells_at(perturbed)[:, :1]
        ).mean(axis=0)
        return float(
            self.tables
            * p_home ** (self.blocks - 1)
            * (p_home + self.blocks * p_neighbour)
        )

    @property
    def cells_per_table(self) -> int:
        """The number of cells a vector probes per table: its home cell plus one neighbour per block."""
        return self.blocks + 1

    def cells(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        """Return each vector's cell hashes for a table: the home cell, then the nearest neighbour in each block."""
        projections, shifts = _build_projections(self, unit_vectors.shape[1])
        batches = []
        for start in range(0, len(unit_vectors), _VECTORS_PER_BATCH):
            points = (
                _quantize(unit_vectors[start : start + _VECTORS_PER_BATCH], 20)
                @ projections[table]
                + shifts[table]
            )
            batches.append(self._cells_at(points.reshape(-1, self.blocks, 8)))
        return np.concatenate(batches)

    def _cells_at(self, points: np.ndarray) -> np.ndarray:
        multipliers = np.random.default_rng(self.seed).integers(
            1 << 62, size=(self.blocks, 8)
        )

        def hash_points(lattice_points: np.ndarray) -> np.ndarray:
            return ((2 * lattice_points).astype(np.int64) * multipliers).sum(axis=-1)

        nearest = nearest_point(points)
        home_cells = hash_points(nearest).sum(axis=-1, keepdims=True)
        return np.concatenate(
            [home_cells, home_cells + hash_points(nearest_root(points - nearest))],
            axis=-1,
        )


def nearest_point(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point (Conway and Sloane, 1982).

    Its coordinates are all integers or all half-integers, with an even sum.
    """
    integer = _round_to_even_sum(points)
    half_integer = _round_to_even_sum(points - 0.5) + 0.5
    integer_is_closer = np.square(points - integer).sum(axis=-1) <= np.square(
        points - half_integer
    ).sum(axis=-1)
    return np.where(integer_is_closer[..., None], integer, half_integer)


def nearest_root(offsets: np.ndarray) -> np.ndarray:
    """Return the E8 root with the largest dot product with each offset.

    The 240 roots are the vectors from a lattice point to its neighbours. Each has either two coordinates of
    magnitude 1, or eight of magnitude 1/2 with an even number of negative signs.
    """
    signs = np.where(offsets < 0, -1.0, 1.0)
    order = np.argsort(np.abs(offsets), axis=-1, kind="stable")
    axes = np.arange(8)
    integer = signs * ((axes == order[..., 7:]) | (axes == order[..., 6:7]))
    half_integer = (
        signs
        * np.where(axes == order[..., :1], signs.prod(axis=-1, keepdims=True), 1)
        / 2
    )
    return np.where(
        ((integer - half_integer) * offsets).sum(axis=-1, keepdims=True) >= 0,
        integer,
        half_integer,
    )


def _round_to_even_sum(points: np.ndarray) -> np.ndarray:
    """Round to integers; if the sum is odd, round the coordinate with the largest error the other way."""
    rounded = np.rint(points)
    errors = points - rounded
    max_error_mask = np.arange(8) == np.abs(errors).argmax(axis=-1, keepdims=True)
    return rounded + max_error_mask * np.copysign(
        rounded.sum(axis=-1, keepdims=True) % 2, errors
    )


@lru_cache(maxsize=8)
def _build_projections(
    hashing: LatticeHash, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a Gaussian projection matrix and a random lattice shift for each table."""
    rng = np.random.default_rng([hashing.seed, dimensions])
    projected_dims = hashing.blocks * 8
    scale = hashing.spread / math.sqrt(2 - 2 * hashing.threshold)
    matrices = rng.normal(0, scale, (hashing.tables, dimensions, projected_dims))
    return _quantize(matrices, 16), _quantize(
        rng.uniform(0, 2, (hashing.tables, projected_dims)), 16
    )


def _quantize(values: np.ndarray, bits: int) -> np.ndarray:
    """Round to ``bits`` fractional bits, so that dot products are exact and every task computes the same cells."""
    return np.rint(values * (1 << bits)) / (1 << bits)
