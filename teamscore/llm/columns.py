"""Column expressions shared by several operators."""

from __future__ import annotations

import json
import string
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    crc32,
    from_json,
    lit,
    shiftrightunsigned,
    translate,
    xxhash64,
)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def collection_literal(value: Any, data_type: str) -> Column:
    """Build an array or map literal of any size. Spark parses it once, during plan optimization."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without losing precision for any long value."""
    return call_function("div", dividend.cast("long"), lit(divisor).cast("long"))


def assign_fold(identifier: Column, num_folds: int) -> Column:
    """Hash an id to a fold, deterministically across runs and engines. Return null for a null id."""
    return crc32(identifier.cast("string").cast("binary")) % num_folds


def lot(*key_cols: Column | str) -> Column:
    """Hash the key columns to a pseudorandom number in [0, 1) for reproducible sampling."""
    return shiftrightunsigned(xxhash64(*key_cols), 11) / float(1 << 53)
