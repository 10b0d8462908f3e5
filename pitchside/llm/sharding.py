"""Deal documents to shards by balanced label propagation.

Documents of equal text are linked.  They start spread over all shards.  In
each round every group takes the shard that holds most of it, among those
with room for all of it, the largest groups first, until no group that waits
fits anywhere.  A group larger than a shard first fills as many as it can, and
what is left of it goes on as a group of its own.  Groups that no shard has
room for, and documents without links, fill what is left.  The numbers of
documents in any two shards differ by one at most, so a group is cut only
where no shard can hold it.

State is one row for each group, never one row for each pair of documents.
Null texts count as empty.  Repeated rows are documents of their own; rows
without an id are dealt like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.prefix_sums import buckets_for, running_total
from pitchside.sources.storage import materialize

SHARDS = 24
_GROUP = ["size", "text_crc32", "_text"]


def _largest_first(buckets: int) -> Column:
    """Buckets of groups by size class, and inside a class by text."""
    return (F.lit(40) - F.floor(F.log2("n"))) * buckets + F.pmod(F.col("_text"), F.lit(buckets))


def _fill_whole_shards(groups: DataFrame, room: list[int]) -> tuple[DataFrame, DataFrame]:
    """Shards that groups larger than a shard fill alone, taken off ``room``, and the groups without these rows.

    There are fewer such groups than shards.
    """
    spark, largest = groups.sparkSession, max(room)
    filled, rests = [], []
    for group in sorted(groups.where(F.col("n") > largest).collect(), key=lambda g: (-g["n"], g["_text"])):
        key, left = [group[k] for k in _GROUP], group["n"]
        empty = sorted((s for s, free in enumerate(room) if free), key=lambda s: -group["held"].get(s, 0))
        while left > largest:
            shard = empty.pop(0)
            filled.append((*key, shard, room[shard]))
            left, room[shard] = left - room[shard], 0
        rests.append((*key, left))
    kinds = "size bigint, text_crc32 bigint, _text bigint"
    rest = spark.createDataFrame(rests, f"{kinds}, _left bigint")
    groups = groups.join(F.broadcast(rest), _GROUP, "left").withColumn("n", F.coalesce("_left", "n")).drop("_left")
    return spark.createDataFrame(filled, f"{kinds}, shard int, n bigint"), groups


def _propagate(groups: DataFrame, room: list[int], buckets: int) -> tuple[DataFrame, DataFrame]:
    """Groups with their shards, taken off ``room``, and the groups that no shard has room for."""
    placed, waiting = _fill_whole_shards(groups, room)
    while True:
        shards = F.array(*[F.struct(F.lit(s).alias("shard"), F.lit(free).cast("bigint").alias("free")) for s, free in enumerate(room)])
        liked = F.transform(F.filter(shards, lambda s: s["free"] >= F.col("n")), lambda s: F.struct(
            F.coalesce(F.col("held")[s["shard"]], F.lit(0)).alias("members"), F.xxhash64("_text", s["shard"]).alias("draw"),
            s["shard"].alias("shard"), s["free"].alias("free")))
        wishes = waiting.withColumn("home", F.array_max(liked)).withColumn("shard", F.col("home.shard")).withColumn("_bucket", _largest_first(buckets))
        fitting = running_total(wishes, ["shard"], "_bucket", [F.col(c) for c in _GROUP], F.col("n"), "_before")
        fitting = materialize(fitting.select(*_GROUP, "n", "held", "shard",
                                             F.coalesce(F.col("_before") + F.col("n") <= F.col("home.free"), F.lit(False)).alias("fits")))
        taken = fitting.where("fits").groupBy("shard").agg(F.sum("n").alias("n")).collect()
        if not taken:
            return placed, waiting
        for row in taken:
            room[row["shard"]] -= row["n"]
        placed = placed.unionByName(fitting.where("fits").select(*_GROUP, "shard", "n"))
        waiting = fitting.where("not fits").drop("shard", "fits")


def _fill(loose: DataFrame, room: list[int], buckets: int) -> DataFrame:
    """Parts of groups, and single documents, laid end to end into the room of the shards, the widest first."""
    free, at = [], 0
    for shard in sorted(range(len(room)), key=lambda s: -room[s]):
        free.append((shard, at, at := at + room[shard]))
    loose = running_total(loose.withColumn("_bucket", _largest_first(buckets)), [], "_bucket", [F.col(c) for c in _GROUP], F.col("n"), "_from")
    gaps = F.array(*[F.struct(F.lit(s).alias("shard"), F.lit(a).cast("bigint").alias("a"), F.lit(b).cast("bigint").alias("b"))
                     for s, a, b in free])
    end = F.col("_from") + F.col("n")
    gap = F.explode(F.filter(gaps, lambda g: (g["a"] < end) & (g["b"] > F.col("_from"))))
    return loose.withColumn("gap", gap).select(
        *_GROUP, F.col("gap.shard").alias("shard"), (F.least("gap.b", end) - F.greatest("gap.a", "_from")).alias("n"))


def shard_documents(docs: DataFrame, shards: int = SHARDS, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Shard of every document, and its place in the shard."""
    body = F.coalesce(F.col(text), F.lit(""))
    light = materialize(docs.select(F.col(id_column).alias("doc_id"), (F.octet_length(body) + 8).cast("bigint").alias("size"),
                                    F.crc32(body.cast("binary")).alias("text_crc32"), F.xxhash64(body).alias("_text")))
    rows = light.count()
    buckets = buckets_for(rows)
    room = [rows // shards + (s < rows % shards) for s in range(shards)]
    start = F.pmod(F.xxhash64("doc_id", F.lit("start")), F.lit(shards)).cast("int")
    spread = light.groupBy(*_GROUP, start.alias("shard")).agg(F.count(F.lit(1)).alias("n"))
    groups = materialize(spread.groupBy(*_GROUP).agg(F.sum("n").alias("n"), F.map_from_entries(F.collect_list(F.struct("shard", "n"))).alias("held")))
    placed, waiting = _propagate(groups.where("n > 1"), room, buckets)
    loose = waiting.unionByName(groups.where("n = 1")).drop("held")
    parts = materialize(placed.unionByName(_fill(loose, room, buckets)))

    mixed = F.xxhash64("doc_id", F.lit("slot"))
    ranked = running_total(light.withColumn("_bucket", F.pmod(mixed, F.lit(buckets))), _GROUP, "_bucket",
                           [F.col("doc_id")], F.lit(1), "_rank")
    parts = running_total(parts, _GROUP, "shard", [F.col("n")], F.col("n"), "_first")
    dealt = (ranked.join(parts, _GROUP).where((F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_first") + F.col("n")))
             .select("doc_id", "size", "text_crc32", "shard", "_bucket", "_text", "_rank"))
    return running_total(materialize(dealt), ["shard"], "_bucket", [F.col(c) for c in ["doc_id", "_text", "size", "_rank"]],
                         F.lit(1), "slot").drop("_bucket", "_text", "_rank")


def deal_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shards of all ``documents``, equal in count up to one row."""
    dealt = shard_documents(spark.read.parquet(f"{root}/documents.parquet"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                        F.col("slot").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
