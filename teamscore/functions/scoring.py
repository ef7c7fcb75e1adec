"""Scoring rules as column expressions.

The home and visiting teams play the same ``n`` boards in an open and a closed room and share ``3n`` points:
two per board, and ``n`` for the balance of raw points across all boards. The tournament program supports
neither the tie margin nor the balance, so results are stored as corrections to the program's scores:

* in BAM (board-a-match) mode the program scores the boards, and the correction reverses its
  ten-point wins and adds the balance points;
* in IMP mode the program is forced to score a draw, and the correction is the full margin.

Signed values are from the home team's perspective.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    signum,
    try_divide,
    when,
)

BAM = "BAM"
IMP = "IMP"

OPEN_ROOM = 1
CLOSED_ROOM = 2

# All segments are scored, but only this one contributes to the match corrections.
COUNTED_SEGMENT = 1

# Maximum score difference between the rooms for a board to count as tied.
TIE_MARGIN = 10
# A balance gap of at least 1/10 of the larger balance shifts one balance point; above 1/3 it shifts all of them.
LOW_DIVISOR = 10
HIGH_DIVISOR = 3

POINTS_PER_BOARD = 2
MATCH_POINTS_PER_BOARD = 3


def score_difference(open_score: Column, closed_score: Column) -> Column:
    """Return the home team's net score on a board, computed as a long to avoid overflow."""
    return open_score.cast("long") - closed_score


def board_outcome(difference: Column, tie_margin: int = TIE_MARGIN) -> Column:
    """Return 1 if the home team wins the board, -1 if the visiting team wins, otherwise 0."""
    return (
        when(difference > tie_margin, 1).when(difference < -tie_margin, -1).otherwise(0)
    )


def board_tie_correction(difference: Column) -> Column:
    """Return the BAM correction that reverses a win the program awards at exactly the tie margin."""
    return (
        when(difference == TIE_MARGIN, -1)
        .when(difference == -TIE_MARGIN, 1)
        .otherwise(0)
    )


def displayed_points(difference: Column) -> Column:
    """Return the home points (2, 1 or 0) that the program displays, with no tie margin; 0 for a null difference."""
    return when(difference > 0, POINTS_PER_BOARD).when(difference == 0, 1).otherwise(0)


def negate_for_visitor(home_value: Column) -> Column:
    """Convert a signed value to the visiting team's perspective. Unlike unary minus, this avoids negative zero."""
    return 0 - home_value


def max_balance(h_saldo: Column, v_saldo: Column) -> Column:
    """Return the larger balance, which is used to normalize the gap between the teams."""
    return greatest(h_saldo, v_saldo)


def balance_ratio(h_saldo: Column, v_saldo: Column) -> Column:
    """Return the home lead as a fraction of the larger balance, from -1 to 1; 0 if neither team scored."""
    return coalesce(
        try_divide(h_saldo - v_saldo, max_balance(h_saldo, v_saldo)), lit(0.0)
    )


def by_balance_tier(
    h_saldo: Column,
    v_saldo: Column,
    tier_values: Sequence[Column | int | str],
    low_divisor: Column | int = LOW_DIVISOR,
    high_divisor: Column | int = HIGH_DIVISOR,
) -> Column:
    """Select the first, second or third value for a balance gap in the top, middle or tied tier, respectively.

    Integer comparisons keep the tier boundaries exact and treat two zero balances as tied.
    """
    top, middle, tied = tier_values
    gap = F.abs(h_saldo - v_saldo)
    max_saldo = greatest(h_saldo, v_saldo, lit(1))
    return (
        when(gap * high_divisor > max_saldo, top)
        .when(gap * low_divisor >= max_saldo, middle)
        .otherwise(tied)
    )


def balance_points(
    h_saldo: Column, v_saldo: Column, boards: Column, **divisors: Column | int
) -> Column:
    """Return the shift: the home team's balance points relative to an even split.

    ``boards`` is the configured segment length, regardless of how many boards have been played.
    """
    half_points = by_balance_tier(h_saldo, v_saldo, (boards, 2, 0), **divisors)
    return signum(h_saldo - v_saldo).cast("long") * half_points / 2


def rebase_balance_points(shift: Column, mode: Column, boards: Column) -> Column:
    """Return a team's balance points. BAM mode adds the even split, which the IMP draw already includes."""
    return shift + when(mode == BAM, boards / 2).otherwise(0)


def draw_points(boards: Column) -> Column:
    """Return each team's victory points in a drawn match."""
    return boards * (MATCH_POINTS_PER_BOARD / 2)


class Tally(NamedTuple):
    """Score totals for a set of paired boards. Tallies of separate sets can be added and subtracted."""

    paired_boards: Column
    h_saldo: Column
    v_saldo: Column
    board_lead: Column
    tie_correction: Column
    h_shown: Column

    @classmethod
    def of_board(cls, prefix: str = "") -> Tally:
        """Build a tally from a row's ``open_score`` and ``closed_score`` columns."""
        return cls.of_scores(col(f"{prefix}open_score"), col(f"{prefix}closed_score"))

    @classmethod
    def of_scores(cls, open_score: Column, closed_score: Column) -> Tally:
        """Build the tally for one board. All fields are zero if both scores are null.

        Positive open-room scores and negative closed-room scores are credited to the home team.
        """
        open_score = open_score.cast("long")
        closed_score = closed_score.cast("long")
        difference = open_score - closed_score
        zero = lit(0)
        return cls(
            paired_boards=isnotnull(difference).cast("int"),
            h_saldo=greatest(open_score, zero) - least(closed_score, zero),
            v_saldo=greatest(closed_score, zero) - least(open_score, zero),
            board_lead=board_outcome(difference),
            tie_correction=board_tie_correction(difference),
            h_shown=displayed_points(difference),
        )

    @classmethod
    def from_columns(cls, prefix: str = "") -> Tally:
        """Build a tally from the columns produced by :meth:`named` or :meth:`summed`."""
        return cls(*(col(prefix + name) for name in cls._fields))

    def named(self, prefix: str = "") -> dict[str, Column]:
        """Return the tally's expressions keyed by column name."""
        return {prefix + name: column for name, column in self._asdict().items()}

    def summed(self, prefix: str = "") -> list[Column]:
        """Return aggregate expressions that sum each field."""
        return [
            F.sum(column).alias(name) for name, column in self.named(prefix).items()
        ]

    def where(self, condition: Column) -> Tally:
        """Set all fields to null in rows that fail the condition, so sums ignore them."""
        return Tally(*(when(condition, column) for column in self))

    def minus(self, other: Tally) -> Tally:
        """Subtract another tally field by field."""
        return Tally(*(left - right for left, right in zip(self, other, strict=True)))

    def shift(self, boards: Column) -> Column:
        """Return the balance points shifted to the home team in a segment of the given length."""
        return balance_points(self.h_saldo, self.v_saldo, boards)

    def margin(self, boards: Column) -> Column:
        """Return the home team's points relative to a draw: boards won minus boards lost, plus the shift."""
        return self.board_lead + self.shift(boards)
