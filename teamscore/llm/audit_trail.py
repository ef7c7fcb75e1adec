"""Persistent append-only sequences with shared prefixes, for comparing dynamic programming paths.

Appending does not copy the sequence, and two trails are compared in logarithmic time: binary lifting over
rolling hashes finds their longest common prefix, and the next symbol determines the order.
"""

from __future__ import annotations

HASH_BASE, HASH_MODULUS = 1_000_003, (1 << 61) - 1


class Trail:
    """A sequence of small integers: either empty, or ``parent`` followed by ``symbol``."""

    __slots__ = ("symbol", "length", "digest", "ancestors")

    def __init__(self, parent: Trail | None = None, symbol: int = 0) -> None:
        self.symbol = symbol
        self.length = 0
        self.digest = 0
        # Binary lifting table: the prefixes that are 1, 2, 4, ... symbols shorter.
        self.ancestors: list[Trail] = []
        if parent is not None:
            self.length = parent.length + 1
            self.digest = (parent.digest * HASH_BASE + symbol + 1) % HASH_MODULUS
            self.ancestors.append(parent)
            for level in range(self.length.bit_length() - 1):
                self.ancestors.append(self.ancestors[level].ancestors[level])

    def __lt__(self, other: Trail) -> bool:
        prefix_length = self.common_length(other)
        if prefix_length == min(self.length, other.length):
            return self.length < other.length
        return (
            self.prefix(prefix_length + 1).symbol
            < other.prefix(prefix_length + 1).symbol
        )

    def symbols(self) -> list[int]:
        """Return the full sequence as a list."""
        reversed_symbols, node = [], self
        while node.length:
            reversed_symbols.append(node.symbol)
            node = node.ancestors[0]
        return reversed_symbols[::-1]

    def prefix(self, length: int) -> Trail:
        """Return the trail containing the first ``length`` symbols."""
        node = self
        while node.length > length:
            node = node.ancestors[(node.length - length).bit_length() - 1]
        return node

    def common_length(self, other: Trail) -> int:
        """Return the length of the longest common prefix. Hash matches are verified to rule out collisions."""
        left = self.prefix(other.length)
        right = other.prefix(self.length)
        prefix_length = left.length
        while left is not right and left.length:
            if left.digest != right.digest:
                for level in reversed(range(len(left.ancestors))):
                    if (
                        level < len(left.ancestors)
                        and left.ancestors[level].digest
                        != right.ancestors[level].digest
                    ):
                        left = left.ancestors[level]
                        right = right.ancestors[level]
            # When the hashes match, verify the symbols one by one until both trails reach the same node.
            if left.symbol != right.symbol:
                prefix_length = left.length - 1
            left = left.ancestors[0]
            right = right.ancestors[0]
        return prefix_length
