"""Distributed global ranking.

A window without PARTITION BY moves a whole table into one task.  Instead
rows are range-partitioned on the ordering, numbered inside each partition,
and shifted by the row counts of all earlier partitions.  The offsets table
has one row per partition, so its broadcast is bounded by the partition
count, not by the data.  Range bounds come from sampling, so the numbered
table is materialized once: counting and numbering must see the same
partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.sources.storage import materialize

_POSITION_BITS = 33


def global_rank(df: DataFrame, order: list[Column], partitions: int | None = None,
                name: str = "_rank", running: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order``.

    With ``running``, a column of non-null integers, also add its sum over all
    earlier rows as ``<running>_before``.  With ``keep``, only these columns
    stay; the others serve the order alone.

    ``order`` should be a total order (a key); among exact ties positions are
    assigned arbitrarily but stay a permutation.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                         .select(*(keep or df.columns), F.monotonically_increasing_id().alias("_mid")))
    pid = F.shiftrightunsigned(F.col("_mid"), _POSITION_BITS)
    pos = F.col("_mid").bitwiseAND((1 << _POSITION_BITS) - 1)
    total = F.sum(running) if running else F.lit(0)
    counts = ranged.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"), total.alias("_total"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
                            F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_sum"))
    out = (ranged.withColumn("_pid", pid).withColumn("_pos", pos)
           .join(F.broadcast(offsets), "_pid")
           .withColumn(name, (F.col("_off") + F.col("_pos")).cast("bigint")))
    if running:
        earlier = Window.partitionBy("_pid").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
        out = out.withColumn(f"{running}_before", F.col("_sum") + F.coalesce(F.sum(running).over(earlier), F.lit(0)))
    return out.drop("_pid", "_pos", "_off", "_sum", "_mid")


def exact_median(df: DataFrame, column: str) -> float | None:
    """Median of the non-null values of a column, read from the middle ranks; null without any."""
    ranked = global_rank(df.select(column).where(F.col(column).isNotNull()), [F.col(column)])
    n = ranked.count()
    middle = ranked.where(F.col("_rank").isin((n - 1) // 2, n // 2))
    return middle.agg(F.avg(F.col(column).cast("double"))).first()[0]
