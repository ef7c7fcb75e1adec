"""Wu-Manber (1994) multi-pattern search for the word n-grams of many passages, with tables in packed arrays.

A search frame as long as the shortest n-gram slides over the text. The hash of its last *block* of words gives
the distance it can shift without skipping a match. When the shift is 0, that hash selects a bucket of candidate
n-grams, the frame's prefix hash filters the bucket, and the remaining candidates are compared byte by byte.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np

# Table memory per passage word: a key, a position, an offset and up to eight shift entries.
BYTES_PER_WORD = 24

_MIXER = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)

# Start position, length in words, and the indices of the passages that contain the n-gram.
Occurrence = tuple[int, int, set[int]]


class WuManber:
    """Matches the ``ngram_size``-word n-grams of passages, or shorter passages whole. Words are single-space delimited."""

    def __init__(self, passages: Sequence[bytes], ngram_size: int) -> None:
        # Build separate tables per length range, so that a short passage does not limit the shifts of all others.
        ids_by_length = defaultdict(list)
        for passage_id, passage in enumerate(passages):
            ids_by_length[min(passage.count(b" ") + 1, ngram_size).bit_length()].append(
                passage_id
            )
        self._tables = [
            _SearchTables(passages, passage_ids, ngram_size)
            for passage_ids in ids_by_length.values()
        ]

    def find(self, words: Sequence[bytes]) -> Iterator[Occurrence]:
        """Return all occurrences, including overlapping ones."""
        word_hashes = _hash_words(words, len(words))
        return chain.from_iterable(
            tables.find(words, word_hashes)
            for tables in self._tables
            if tables.frame <= len(words)
        )


class _SearchTables:
    """Shift table and hash buckets for a group of passages. An n-gram is identified by its first word's position."""

    def __init__(
        self, passages: Sequence[bytes], passage_ids: list[int], ngram_size: int
    ) -> None:
        self.numbers = passage_ids
        self.passages = [passages[passage_id] for passage_id in passage_ids]
        word_counts = np.array([passage.count(b" ") + 1 for passage in self.passages])
        self.firsts = np.cumsum(word_counts) - word_counts
        self.lengths = np.minimum(word_counts, ngram_size).tolist()
        self.frame = min(self.lengths)
        self.block = min(3, (self.frame + 2) // 3)

        self.offsets = np.zeros(word_counts.sum(), np.int32)
        is_ngram_start = np.zeros(word_counts.sum(), bool)
        for passage, start, count in zip(
            self.passages, self.firsts.tolist(), word_counts.tolist(), strict=True
        ):
            self.offsets[start + 1 : start + count] = (
                np.flatnonzero(np.frombuffer(passage, np.uint8) == ord(" ")) + 1
            )
            is_ngram_start[start : start + max(count - ngram_size, 0) + 1] = True
        positions = np.flatnonzero(is_ngram_start).astype(np.int32)
        block_hashes = self._blocks(
            _hash_words(
                chain.from_iterable(map(bytes.split, self.passages)), word_counts.sum()
            )
        )

        self.unused_bits = max(32 - max(len(positions).bit_length() + 2, 18), 0)
        self.shifts = np.full(
            1 << 32 - self.unused_bits, min(self.frame - self.block + 1, 255), np.uint8
        )
        for shift in reversed(range(self.shifts[0])):
            self.shifts[
                block_hashes[positions + (self.frame - self.block - shift)]
                >> self.unused_bits
            ] = shift
        self.keys = self._keys(block_hashes, positions)
        self.places = positions[self.keys.argsort()]
        self.keys.sort()

    def find(
        self, words: Sequence[bytes], word_hashes: np.ndarray
    ) -> Iterator[Occurrence]:
        block_hashes = self._blocks(word_hashes)
        shifts = self.shifts.take(
            block_hashes[self.frame - self.block :] >> self.unused_bits
        ).tobytes()
        start = 0
        candidate_starts = []
        num_frames = len(shifts)
        while start < num_frames:
            if not (shift := shifts[start]):
                candidate_starts.append(start)
            start += shift or 1
        if not candidate_starts:
            return

        keys = self._keys(block_hashes, np.array(candidate_starts))
        bucket_cache = {}
        lows, highs = (
            self.keys.searchsorted(keys, side).tolist() for side in ("left", "right")
        )
        for start, low, high in zip(candidate_starts, lows, highs, strict=True):
            if low == high:
                continue
            if low not in bucket_cache:
                bucket_cache[low] = self._windows(self.places[low:high])
            for length, ids_by_ngram in bucket_cache[low].items():
                if passage_ids := ids_by_ngram.get(
                    b" ".join(words[start : start + length])
                ):
                    yield start, length, passage_ids

    def _blocks(self, word_hashes: np.ndarray) -> np.ndarray:
        """Compute a 32-bit hash of the block that starts at each word."""
        hashes = np.zeros(len(word_hashes) - self.block + 1, np.uint64)
        for offset in range(self.block):
            hashes += word_hashes[offset : offset + len(hashes)]
            hashes *= _MIXER
        hashes >>= _HALF
        return hashes.astype(np.uint32)

    def _keys(self, block_hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Pack each frame's suffix hash (high bits) and prefix hash (low bits) into a 64-bit key."""
        keys = block_hashes[starts + (self.frame - self.block)].astype(np.uint64)
        keys <<= _HALF
        keys |= block_hashes[starts]
        return keys

    def _windows(self, positions: np.ndarray) -> dict[int, dict[bytes, set[int]]]:
        """Group a bucket's n-grams by length, mapping each to the passages that contain it."""
        ngrams: dict[int, dict[bytes, set[int]]] = {}
        for pos, idx in zip(
            positions.tolist(),
            (self.firsts.searchsorted(positions, "right") - 1).tolist(),
            strict=True,
        ):
            length = self.lengths[idx]
            next_offset = self.offsets[(pos + length) % len(self.offsets)]
            ngram = self.passages[idx][
                self.offsets[pos] : next_offset - 1 if next_offset else None
            ]
            ngrams.setdefault(length, {}).setdefault(ngram, set()).add(
                self.numbers[idx]
            )
        return ngrams


def _hash_words(words: Iterable[bytes], count: int) -> np.ndarray:
    """Hash each word. Hashes differ between processes, so tables must be built in the process that uses them."""
    return np.fromiter(map(hash, words), np.int64, count).view(np.uint64)
