"""Running totals inside large groups, without one task for a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task orders at once, about, where a table is large.
ROWS_IN_BUCKET = 100_000
LEAST_BUCKETS = 1024


def buckets_for(rows: int) -> int:
    return max(LEAST_BUCKETS, rows // ROWS_IN_BUCKET)


def running_total(df: DataFrame, keys: list[str], bucket: str, order: list[Column], value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its group.

    ``bucket`` numbers the parts of a group in the wanted order, so that only
    the rows of one part are ordered together; the sums of the parts, one row
    each, give every part its start.
    """
    before = Window.unboundedPreceding, -1
    parts = df.groupBy(*keys, bucket).agg(F.sum(value).alias("_sum"))
    window = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(*before)
    parts = parts.select(*[F.col(k).alias(f"_p{i}") for i, k in enumerate([*keys, bucket])],
                         F.coalesce(F.sum("_sum").over(window), F.lit(0)).alias("_before_part"))
    same = [F.col(k).eqNullSafe(F.col(f"_p{i}")) for i, k in enumerate([*keys, bucket])]
    inside = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(*before)
    return (df.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(parts, same).withColumn(name, F.col("_before_part") + F.col("_inside"))
            .drop("_inside", "_before_part", *[f"_p{i}" for i in range(len(keys) + 1)]))
