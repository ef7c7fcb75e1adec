"""Capture the Spark query plans of writes made in a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrameWriter


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Yield a list that collects the physical plan of each DataFrame written in the block."""
    plans = []

    def with_plan_capture(write_method):
        def wrapper(writer, *args, **kwargs):
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
            return write_method(writer, *args, **kwargs)

        return wrapper

    patched_methods = {
        name: with_plan_capture(getattr(DataFrameWriter, name))
        for name in ("save", "parquet")
    }
    with patch.multiple(DataFrameWriter, **patched_methods):
        yield plans
