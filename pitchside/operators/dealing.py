"""Deal rows by key into parts that fit a task's memory.

Adaptive execution merges parts up to a size in compressed bytes.  Match and
club rows compress well, so such a part can hold far more rows than a task can
sort in memory, and tasks then spill to disk.  Large tables are therefore dealt
into parts counted by rows, which stay as they are.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

ROWS_PER_PART = 200_000


def deal(df: DataFrame, keys: list[str], rows: int | None = None) -> DataFrame:
    """Rows with equal ``keys`` in one part; ``rows`` is about how many ``df`` has.

    Without ``rows``, or where few parts hold them all, Spark decides how many parts there are.
    """
    parts = math.ceil((rows or 0) / ROWS_PER_PART)
    counted = [parts] if parts > df.sparkSession.sparkContext.defaultParallelism else []
    return df.repartition(*counted, *keys)
