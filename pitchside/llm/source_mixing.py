"""Mix sources to target weights with a low-discrepancy schedule.

The words of each source form a stream of shuffled documents, repeated as
often as its target asks and cut into blocks of equal length.  Van der Corput
points, mapped through the cumulative block counts of the sources, deal the
slots of the schedule to the sources, so that every stretch of the schedule
holds them in nearly the wanted shares.  The slots of a source, ranked, take
its blocks in turn.  Each piece of a document that a block holds is given with
its slot and its place there, so the mix can be read in the order of the
schedule.

Null texts and texts without words have size 0 and are never taken.  Rows
equal in id, source and text are laid out one after the other.
A source is one value of the source column; null is the last source.  The
order of documents depends on hashes alone, so reruns agree.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.prefix_sums import buckets_for, running_total
from pitchside.llm.quality_rules import words_of
from pitchside.sources.storage import materialize

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 4096
_KEYS = ("_source", "_id", "_text")


def targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
            most: float = MOST_REPEATS) -> dict[str | None, float]:
    """Words wanted from each source.

    Sources, by code point and null last, have the ``weights`` in turn and share
    ``share`` times all words by them.  None gets over ``most`` times its own
    size; what it can't take goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_sources, out = share * sum(sizes.values()), set(order), {}
    while open_sources:
        each = left / sum(weight[s] for s in open_sources)
        full = [s for s in order if s in open_sources and each * weight[s] >= most * sizes[s]]
        if not full:
            return out | {s: each * weight[s] for s in open_sources}
        for s in full:
            out[s] = float(most * sizes[s])
            left -= out[s]
            open_sources.remove(s)
    return out


def _items(docs: DataFrame, id_column: str, source: str, text: str) -> DataFrame:
    """Distinct documents with their size in words and how many rows hold them."""
    light = docs.select(F.col(source).alias("_source"), F.col(id_column).alias("_id"),
                        F.xxhash64(F.col(text)).alias("_text"), F.size(words_of(F.col(text))).cast("bigint").alias("_size"))
    return light.groupBy(*_KEYS).agg(F.first("_size").alias("_size"), F.count(F.lit(1)).alias("_rows"))


def _slots(spark: SparkSession, blocks: list[int]) -> DataFrame:
    """Schedule of slots: source number, rank among the slots of its source, and place."""
    bits = max(1, (max(1, sum(blocks)) - 1).bit_length())
    ends = [sum(blocks[:i + 1]) for i in range(len(blocks))]
    point = F.conv(F.reverse(F.lpad(F.bin("id"), bits, "0")), 2, 10).cast("bigint")
    slots = (spark.range(1 << bits).select(F.col("id").alias("slot"), point.alias("_point"))
             .where(F.col("_point") < ends[-1])
             .select("slot", F.size(F.filter(F.lit(ends), lambda end: end <= F.col("_point"))).alias("_number"),
                     F.shiftright("slot", 12).alias("_part")))
    return running_total(slots, ["_number"], "_part", [F.col("slot")], F.lit(1), "_block").select("slot", "_number", "_block")


class Mix:
    """The laid-out streams of all sources and the schedule that takes their blocks."""

    def __init__(self, docs: DataFrame, id_column: str = "doc_id", source: str = "source", text: str = "text",
                 block_words: int = BLOCK_WORDS):
        spark = docs.sparkSession
        self.items = materialize(_items(docs, id_column, source, text))
        found = self.items.groupBy("_source").agg(F.sum(F.col("_size") * F.col("_rows")), F.sum("_rows")).collect()
        self.sizes = {r[0]: r[1] for r in found}
        self.targets = targets(self.sizes)
        order = sorted(self.sizes, key=lambda s: (s is None, s or ""))
        wanted = [round(self.targets[s]) for s in order]
        self.block_words = block_words
        self.slots = _slots(spark, [math.ceil(w / block_words) for w in wanted] or [0])
        rows = [(i, s, self.sizes[s], float(self.targets[s]), w) for i, (s, w) in enumerate(zip(order, wanted))]
        kinds = f"_number int, _name {dict(self.items.dtypes)['_source']}, source_size bigint, target double, _wanted bigint"
        sources = spark.createDataFrame(rows, kinds)
        buckets = buckets_for(sum(r[2] for r in found))
        place = F.xxhash64(F.lit("mix"), "_id", "_text")
        laid = (self.items.join(sources, F.col("_source").eqNullSafe(F.col("_name"))).drop("_name")
                .withColumn("_place", place).withColumn("_bucket", F.pmod("_place", F.lit(buckets))))
        laid = running_total(laid, ["_number"], "_bucket", [F.col("_place"), F.col("_id"), F.col("_text")],
                             F.col("_size") * F.col("_rows"), "_start")
        self.laid = materialize(laid.withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_rows") - 1)))
                                .withColumn("_start", F.col("_start") + F.col("_copy") * F.col("_size")))

    def _occurrences(self) -> DataFrame:
        """Each time that the stream of a source, up to its target, comes to a document."""
        size, length, wanted = F.col("_size"), F.col("source_size"), F.col("_wanted")
        last = F.floor((wanted - F.col("_start") - 1) / F.greatest(length, F.lit(1)))
        epochs = F.when((size > 0) & (F.col("_start") < wanted), F.sequence(F.lit(0).cast("bigint"), last))
        return (self.laid.withColumn("_epoch", F.explode(epochs))
                .withColumn("_from", F.col("_start") + F.col("_epoch") * length)
                .withColumn("_to", F.least(F.col("_from") + size, wanted)))

    def taken(self) -> DataFrame:
        """Words that the schedule takes from each document, repeats counted, and the pieces that they come in."""
        block = self.block_words
        first, last = F.floor(F.col("_from") / block), F.floor((F.col("_to") - 1) / block)
        pieces = self._occurrences().withColumn("_block", F.explode(F.sequence(first, last)))
        begin = F.greatest(F.col("_from"), F.col("_block") * block)
        words = F.least("_to", (F.col("_block") + 1) * block) - begin
        piece = F.struct("slot", (begin - F.col("_block") * block).alias("place"), (begin - F.col("_from")).alias("first_word"), words.alias("words"))
        return (pieces.join(self.slots, ["_number", "_block"]).groupBy(*_found(), F.col("_copy").alias("_found_copy"))
                .agg(F.sum(words).alias("_taken"), F.array_sort(F.collect_list(piece)).alias("_pieces")))

    def starts(self) -> DataFrame:
        """Slot, and place in its block, of the first word of each document, each time that the mix holds it.

        Equal rows have the places of the first of them.
        """
        begun = self._occurrences().where("_copy = 0").withColumn("_block", F.floor(F.col("_from") / self.block_words))
        return begun.join(self.slots, ["_number", "_block"]).select(
            *_found(), F.col("slot").alias("mix_slot"), (F.col("_from") - F.col("_block") * self.block_words).alias("mix_place"))


def _found() -> list[Column]:
    """The keys of a document under other names, so that a join can tell the sides apart."""
    return [F.col(key).alias(f"_found{key}") for key in _KEYS]


def _same(source: Column, id_column: Column, text_hash: Column) -> Column:
    return (source.eqNullSafe(F.col("_found_source")) & id_column.eqNullSafe(F.col("_found_id"))
            & text_hash.eqNullSafe(F.col("_found_text")))


def taken_words(docs: DataFrame) -> DataFrame:
    """Size, source target, words taken and their pieces in the schedule for every row of ``docs``."""
    mix = Mix(docs)
    same = _same(*[F.col(key) for key in _KEYS]) & (F.col("_copy") == F.col("_found_copy"))
    return mix.laid.join(mix.taken(), same, "left").select(
        F.col("_id").alias("doc_id"), F.col("_size").alias("size"), "source_size", "target",
        F.coalesce("_taken", F.lit(0)).alias("taken"), F.coalesce("_pieces", F.array()).alias("pieces"))


def scheduled_documents(docs: DataFrame, id_column: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The documents of the mix in the order of the schedule, each as often as it is taken, with ``mix_slot`` and ``mix_place``."""
    same = _same(F.col(source), F.col(id_column), F.xxhash64(F.col(text)))
    placed = docs.join(Mix(docs, id_column, source, text).starts(), same)
    return (placed.select(*[F.col(f"`{c}`") for c in docs.columns], "mix_slot", "mix_place")
            .repartitionByRange("mix_slot", "mix_place").sortWithinPartitions("mix_slot", "mix_place"))


def mixed_documents(docs: DataFrame, id_column: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The documents of the mix in the order of the schedule, with the columns of ``docs`` alone."""
    return scheduled_documents(docs, id_column, source, text).drop("mix_slot", "mix_place")


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all ``documents`` takes from each of them, and where they stand in it."""
    return taken_words(spark.read.parquet(f"{root}/documents.parquet"))
