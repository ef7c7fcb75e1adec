"""Use minimizers to select a small set of suffixes that represents all fixed-length windows of a text.

A window's *anchor* is the start of its minimizer (Roberts et al., 2004): the substring of
:func:`get_anchor_length` bytes with the smallest hash. It depends only on the window's bytes, so identical
windows have the same anchor offset, and consecutive windows usually share an anchor.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_WINDOWS_AT_ONCE = 1 << 15
_POSITION_MASK = np.uint64((1 << 32) - 1)

# One random value per byte value. With the low bit set, they also serve as odd multipliers.
_BYTE_HASH_TABLE = np.random.Generator(np.random.PCG64(0)).integers(
    1 << 64, size=256, dtype=np.uint64
)


class WindowRun(NamedTuple):
    """A run of ``windows`` consecutive windows from ``start`` that share the anchor at ``start + anchor``.

    ``lead`` is the hash of the bytes at the anchor. Consecutive identical runs, which occur in periodic
    text, are collapsed into one and counted in ``copies``.
    """

    lead: int
    start: int
    windows: int
    anchor: int
    copies: int = 1


WINDOW_RUN_TYPE = (
    "struct<lead: long, start: int, windows: int, anchor: int, copies: int>"
)


def get_anchor_length(length: int) -> int:
    """Return the largest power of two up to a third of the window length, balancing selectivity and run length."""
    return 1 << max((length // 3).bit_length() - 1, 0)


def anchored_runs(text: bytes, length: int) -> list[WindowRun]:
    """Return runs covering each ``length``-byte window exactly once. Working memory is independent of text size."""
    runs, previous_bytes = [], None
    for offset in range(0, len(text) - length + 1, _WINDOWS_AT_ONCE):
        chunk = np.frombuffer(
            text[offset : offset + _WINDOWS_AT_ONCE + length - 1], np.uint8
        )
        hashes = _rolling_hashes(chunk, get_anchor_length(length))
        anchors = _sliding_argmin(hashes, length - get_anchor_length(length) + 1)
        starts = [0, *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist()]
        indices = anchors[starts]
        for start, stop, anchor, anchor_hash in zip(
            starts,
            [*starts[1:], len(anchors)],
            indices.tolist(),
            hashes.view(np.int64)[indices].tolist(),
            strict=True,
        ):
            run_bytes = text[offset + start : offset + stop + length - 1]
            if run_bytes == previous_bytes:
                runs[-1] = runs[-1]._replace(copies=runs[-1].copies + 1)
            else:
                runs.append(
                    WindowRun(anchor_hash, offset + start, stop - start, anchor - start)
                )
            previous_bytes = run_bytes
    return runs


def _rolling_hashes(byte_values: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length``-byte substring at each position by repeatedly doubling the span."""
    hashes = _BYTE_HASH_TABLE.take(byte_values)
    span = 1
    while span < length:
        combined = hashes[:-span] * (_BYTE_HASH_TABLE[span.bit_length()] | np.uint64(1))
        combined += hashes[span:]
        hashes, span = combined, 2 * span
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of ``width`` hashes, comparing the upper 32 bits."""
    minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while step := min(span, width - span):
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return (minima & _POSITION_MASK).view(np.int64)
