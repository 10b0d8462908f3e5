"""Lagged exponential moving averages as window computations.

The lagged EMA of a sequence x1, x2, ... with a = 2 / (span + 1) is
e1 = null, e2 = x1, en = (1 - a) * e(n-1) + a * x(n-1): the classic
recursive EMA (no bias adjustment) of the values strictly before each row.

Spark SQL has no recursive window function.  The recursion unrolls into a
sum of the earlier values weighted by powers of (1 - a), which Spark computes
as a running window sum; history older than K rows, where (1 - a)^K falls
below the chosen tolerance, no longer changes a double, so sequences are
processed in bounded chunks that each carry K rows of context.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_TOLERANCE = 1e-17


def history_rows(span: float, tolerance: float = DEFAULT_TOLERANCE) -> int:
    """Number of preceding rows that still matter for a lagged EMA of ``span``."""
    alpha = 2.0 / (span + 1.0)
    return int(math.ceil(math.log(tolerance) / math.log(1.0 - alpha)))


def with_chunked_emas(seq: DataFrame, group: list[str], pos: str,
                      series: list[tuple[str, Column, float]], chunk_rows: int = 512,
                      tolerance: float = DEFAULT_TOLERANCE, length: str | None = None) -> DataFrame:
    """Add lagged EMAs with constant work per row, exact to double precision.

    ``seq`` holds one row per element with a dense 0-based position ``pos``
    inside its ``group``; ``series`` lists (output name, non-null value,
    span).  With r = 1 - a the recursion unrolls to
    e = sum_{j<n} a r^(n-1-j) x_j + r^(n-1) x_first, so each EMA is a running
    sum of scaled values.  Rows are cut into chunks of ``chunk_rows``
    positions, and the last K positions of each chunk (older rows weigh less
    than ``tolerance``) are copied into the next chunk as context.  Scaling
    is relative to the start of each chunk's partition, so no power of r
    leaves the double range, and every window partition holds at most
    ``chunk_rows + K`` rows however long a group's history is.  Where a column
    ``length`` holds the size of the row's group, no context is copied past
    the group's end.
    """
    k = max(history_rows(span, tolerance) for _, _, span in series)
    size = max(chunk_rows, k)
    for _, _, span in series:
        if (size + k) * math.log((span + 1.0) / (span - 1.0)) > 600:
            raise ValueError("chunk too long for the span; lower chunk_rows")
    chunk = F.floor(F.col(pos) / size)
    tail = (F.col(pos) % size) >= (size - k)
    if length:
        tail = tail & ((chunk + 1) * size < F.col(length))
    copies = F.when(tail, F.array(F.struct(chunk.alias("c"), F.lit(True).alias("own")),
                                  F.struct((chunk + 1).alias("c"), F.lit(False).alias("own"))))
    copies = F.coalesce(copies, F.array(F.struct(chunk.alias("c"), F.lit(True).alias("own"))))
    names = [name for name, _, _ in series]
    spread = (seq.withColumns({f"_x_{name}": value.cast("double") for name, value, _ in series})
              .withColumn("_copy", F.explode(copies)).select("*", "_copy.c", "_copy.own").drop("_copy"))
    local = F.col(pos) - (F.col("c") * size - k)
    w = Window.partitionBy(*group, "c").orderBy(pos)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    first = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = {}
    for name, _, span in series:
        alpha = 2.0 / (span + 1.0)
        keep = 1.0 - alpha
        x = F.col(f"_x_{name}")
        running = F.sum(F.lit(alpha) * x * F.pow(F.lit(1.0 / keep), local)).over(before)
        standard = F.pow(F.lit(keep), local - 1) * running
        head = F.when(F.col("c") == 0, F.pow(F.lit(keep), F.col(pos)) * F.first(x).over(first)) \
                .otherwise(F.lit(0.0))
        cols[name] = F.when(F.col(pos) > 0, standard + head)
    out = spread.withColumns(cols).filter(F.col("own"))
    return out.drop("c", "own", *[f"_x_{n}" for n in names])
