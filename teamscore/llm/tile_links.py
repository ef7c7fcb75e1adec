"""Exact cosine similarity within tiles of lattice cells, aggregated to one row per node.

A pair may collide in many hash tables and is counted only in the first. Sparse tiles are processed together
as a single edge list. A dense tile stores its links as a bit matrix, so its pairs are never enumerated.

A *links* array has three int64 rows: a node, a node it is connected to, and a partial link count for the first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from teamscore.llm.balls import NO_BALL
from teamscore.llm.components import find_component_roots
from teamscore.llm.lattice import LatticeHash
from teamscore.llm.vectors import normalize_rows

_PAIRS_PER_BATCH = 500_000

# For tiles with at least this many links, a bit matrix is faster than an edge list. Both give the same result.
_MATRIX_THRESHOLD = 8_000


def link_tiles(
    hashing: LatticeHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each batch of tiles, emit one row per linked ``node`` with its batch-local ``root`` and ``links`` count."""
    for batch in batches:
        link_arrays = [
            links
            for chunk in _split_tile_batch(batch)
            for links in _TileBatch(hashing, chunk).links()
        ]
        if link_arrays:
            yield pa.record_batch(
                list(_folded(np.hstack(link_arrays))), names=["node", "root", "links"]
            )


def _split_tile_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into chunks of tiles with the same vector dimension and a bounded number of pairs."""
    dims = batch["length"].to_numpy()
    sizes = batch["members"].value_lengths().to_numpy().astype(np.int64)
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        chunk_ids = (
            np.cumsum(sizes[indices] * (sizes[indices] + dim)) // _PAIRS_PER_BATCH
        )
        yield from map(
            batch.take, np.split(indices, np.flatnonzero(np.diff(chunk_ids)) + 1)
        )


def _folded(links: np.ndarray) -> np.ndarray:
    """Aggregate links to one entry per node, with the lowest node in its component and its total link count."""
    nodes, inverse = np.unique(links[:2], return_inverse=True)
    left, right = inverse.reshape(2, -1)
    link_counts = np.bincount(left, links[2], len(nodes)).astype(np.int64)
    return np.stack(
        [nodes, nodes[find_component_roots(len(nodes), left, right)], link_counts]
    )


class _TileBatch:
    """The members of several tiles, flattened into parallel arrays.

    *Probes* are the indices of members that probe their tile's cell (``visits``), and *candidates* are the
    indices of members that have it as their home cell (``resides``).
    """

    def __init__(self, hashing: LatticeHash, tiles: pa.RecordBatch) -> None:
        members = tiles["members"].flatten()
        self.hashing = hashing
        self.units = normalize_rows(members.field("embedding"))
        self.bounds = tiles["members"].offsets.to_numpy()
        self.table = np.repeat(tiles["table"].to_numpy(), np.diff(self.bounds))
        self.node, self.digest, self.copies, self.ball, self.visits, self.resides = (
            members.field(name).to_numpy(zero_copy_only=False)
            for name in ("node", "digest", "copies", "ball", "visits", "resides")
        )

    def links(self) -> Iterator[np.ndarray]:
        """Yield the links in these tiles that no earlier hash table finds."""
        sparse_pairs = []
        for indices in map(np.arange, self.bounds[:-1], self.bounds[1:]):
            probes = indices[self.visits[indices]]
            candidates = indices[self.resides[indices]]
            adjacency = self._linked(probes, candidates)
            if (num_links := np.count_nonzero(adjacency)) >= _MATRIX_THRESHOLD:
                yield self._from_matrix(probes, candidates, adjacency)
            elif num_links:
                rows, columns = np.nonzero(adjacency)
                sparse_pairs.append(np.stack([probes[rows], candidates[columns]]))
        if sparse_pairs:
            yield self._from_list(np.hstack(sparse_pairs))

    def _linked(self, probes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Build the adjacency matrix. The probe must have the lower digest, so a table finds a pair at most once."""
        adjacency = (
            self.units[probes] @ self.units[candidates].T >= self.hashing.threshold
        )
        adjacency &= self.digest[probes, None] < self.digest[candidates]
        if adjacency.any():
            adjacency &= (self.ball[probes, None] != self.ball[candidates]) | (
                self.ball[candidates] == NO_BALL
            )
        return adjacency

    def _from_list(self, pairs: np.ndarray) -> np.ndarray:
        """Build links from an edge list, dropping pairs that collide in an earlier table.

        Similar pairs collide in most tables, so few vectors need rehashing after the first few tables.
        """
        tables = self.table[pairs[0]]
        is_first = np.ones(len(tables), bool)
        pending = np.flatnonzero(tables)
        earlier_table = 0
        while len(pending):
            probed_cells, home_cells = self._cells(*pairs[:, pending], earlier_table)
            is_first[pending] = (probed_cells != home_cells[:, None]).all(axis=1)
            earlier_table += 1
            pending = pending[is_first[pending] & (tables[pending] > earlier_table)]
        src = pairs[:, is_first].ravel()
        dst = pairs[::-1, is_first].ravel()
        return _folded(np.stack([self.node[src], self.node[dst], self.copies[dst]]))

    def _from_matrix(
        self, probes: np.ndarray, candidates: np.ndarray, adjacency: np.ndarray
    ) -> np.ndarray:
        """Build links from an adjacency matrix, masking out pairs that collide in an earlier table."""
        bits = np.packbits(adjacency, axis=1)
        for earlier_table in range(self.table[probes[0]]):
            pending = np.flatnonzero(bits.any(axis=1))
            if not len(pending):
                break
            bits[pending] &= ~_visited_homes_bitmask(
                *self._cells(probes[pending], candidates, earlier_table)
            )
        adjacency = np.unpackbits(bits, axis=1, count=len(candidates)).view(bool)

        nodes = self.node[np.concatenate([probes, candidates])]
        link_counts = np.concatenate(
            [
                adjacency @ self.copies[candidates],
                (adjacency * self.copies[probes, None]).sum(axis=0),
            ]
        )
        return np.stack([nodes, nodes[_find_bipartite_roots(adjacency)], link_counts])[
            :, link_counts > 0
        ]

    def _cells(
        self, probes: np.ndarray, candidates: np.ndarray, table: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each probe's cells and each candidate's home cell in a table, hashing every member at most once."""
        unique_indices = np.flatnonzero(
            np.bincount(np.concatenate([probes, candidates]))
        )
        cells = np.empty((len(self.units), self.hashing.cells_per_table), np.int64)
        cells[unique_indices] = self.hashing.cells(self.units[unique_indices], table)
        return cells[probes], cells[candidates, 0]


def _visited_homes_bitmask(
    probed_cells: np.ndarray, home_cells: np.ndarray
) -> np.ndarray:
    """Return a packed bitmask per probe, marking which of ``home_cells`` are among its probed cells."""
    cells, inverse = np.unique(home_cells, return_inverse=True)
    # The extra all-false row is a sentinel for cells with no candidates.
    membership = np.zeros((len(cells) + 1, len(home_cells)), bool)
    membership[inverse, np.arange(len(home_cells))] = True
    cell_indices = np.searchsorted(cells, probed_cells)
    cell_indices[cells.take(cell_indices, mode="clip") != probed_cells] = len(cells)
    return np.bitwise_or.reduce(np.packbits(membership, axis=1)[cell_indices.T])


def _find_bipartite_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each vertex's connected component, numbering rows first and then columns.

    Each iteration merges along one link per row and column, then drops the links within a component.
    """
    num_rows = len(adjacency)
    roots = np.arange(sum(adjacency.shape))
    while adjacency.any():
        rows = np.flatnonzero(adjacency.any(axis=1))
        columns = np.flatnonzero(adjacency.any(axis=0))
        left = np.concatenate([rows, adjacency.argmax(axis=0)[columns]])
        right = np.concatenate([adjacency.argmax(axis=1)[rows], columns]) + num_rows
        roots = find_component_roots(len(roots), roots[left], roots[right])[roots]
        adjacency = adjacency & (roots[:num_rows, None] != roots[num_rows:])
    return roots
