"""Apply Python functions to full texts on the executors."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from teamscore.session import add_package_to_worker_path

MAX_BROADCAST_BYTES = 512 << 20


def map_text(func: Callable[[bytes], Any], text: Column, return_type: str) -> Column:
    """Apply a picklable function to the UTF-8 bytes of each text, in Arrow batches. Null is treated as empty.

    The function is broadcast; ``ValueError`` is raised if its pickled size exceeds :data:`MAX_BROADCAST_BYTES`.
    Each worker unpickles it once, so any lookup tables it builds lazily are reused across batches.
    """
    if (size := len(cloudpickle.dumps(func))) > MAX_BROADCAST_BYTES:
        raise ValueError(
            f"a function of {size} bytes is too large to send to every worker"
        )
    spark = SparkSession.active()
    add_package_to_worker_path(spark)
    broadcast_func = spark.sparkContext.broadcast(func)
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [broadcast_func.value(value.as_py() or b"") for value in texts], arrow_type
        )

    return arrow_udf(process_batch, data_type)(text.cast("string").cast("binary"))
