"""Field parsers for manually entered score files."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_substr, when

# Field values that represent null.
NULL_FIELDS = ("", r"\N")

# Percentage of a board awarded by a director's average-plus, average and average-minus rulings.
AVERAGE_AWARD_PERCENTAGES = {"A+": 60, "A": 50, "A-": 40}


def parse_integer(field: Column) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer; return null if malformed or out of range."""
    return when(field.rlike(r"\A[+-]?[0-9]+\z"), field.try_cast("int"))


def parse_award(field: Column) -> Column:
    """Parse an artificial result (an :data:`AVERAGE_AWARD_PERCENTAGES` key, or ``0%`` to ``100%``) as a percentage.

    Parsing is strict to avoid misreading a ruling: any other value, such as ``a+`` or ``62.5%``, returns null.
    """
    percent = regexp_substr(field, lit(r"\A[0-9]+(?=%\z)")).try_cast("int")
    average_awards = (
        when(field == code, percentage)
        for code, percentage in AVERAGE_AWARD_PERCENTAGES.items()
    )
    return coalesce(when(percent <= 100, percent), *average_awards)
