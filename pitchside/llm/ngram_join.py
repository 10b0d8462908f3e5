"""Groups of near-duplicate documents: an exact join on the Jaccard similarity of word n-grams.

Documents of equal n-gram sets are one class.  Two sets that are similar
enough share one of their first n-grams in any common order, so classes meet
in blocks, one for each such n-gram.  The order puts n-grams that many of all
documents hold last; it changes the size of the blocks, never the result.

Every class is also a point: its n-grams, hashed into ``GROUPS`` groups, are
counted.  The summed minima of two points bound the overlap of the sets.  In
a block, an R-tree over the points finds the pairs that the bound allows, and
the sets of these pairs are compared exactly.  Before that, each class is
compared with two centres of each of its blocks; blocks whose classes are
then all in one component need no tree.  Classes too far apart in size never
meet.  Large blocks are cut into parts that meet in pairs.

Null texts and texts without words have no n-grams and are linked with
nothing.  A text of fewer words has one n-gram of all of them.  Repeated rows
and rows without an id get the component of their class.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from pitchside.llm.arrays import LOWER, nested, shingle_hashes, signed, slices, span_hashes, word_spans
from pitchside.llm.components import connected_components
from pitchside.sources.storage import materialize

WORDS = 5
PERCENT = 80
GROUPS = 256
#: Hash buckets (as bits) in which documents are counted to tell rare n-grams from common ones, and parts that travel apart.
COUNTER_BITS = 22
COUNTER_PARTS = 1024
#: Points in a leaf of the tree, and classes of a block that one task compares.
LEAF = 32
PART = 2000
#: Blocks that a class names, the lowest first, so that a pair is given by the first block it shares.
NAMED = 64


def ngram_sets(batch: pa.RecordBatch, column: str, words: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Sorted distinct n-gram hashes of every text, letters A to Z lowered."""
    for part, data, bounds in slices(batch, column):
        data = LOWER[data]
        starts, ends, of_text = word_spans(data, bounds)
        hashes, ranges = shingle_hashes(span_hashes(data, starts, ends), of_text, words)
        yield part, [np.unique(hashes[a:b]) for a, b in zip(ranges[:-1], ranges[1:])]


def _digest(found: np.ndarray) -> bytes:
    return hashlib.blake2b(found.tobytes(), digest_size=16).digest()


def _bucket(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _spread(docs: DataFrame, words: int) -> np.ndarray:
    """How many documents hold the n-grams of each hash bucket, over all documents."""
    parts, size = COUNTER_PARTS, (1 << COUNTER_BITS) // COUNTER_PARTS

    def rows(counts: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.int32()), pa.array([c.tobytes() for c in counts.values()], pa.binary())],
                                          names=["part", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(parts * size, np.uint32)
        for batch in batches:
            for _, sets in ngram_sets(batch, "text", words):
                np.add.at(counts, _bucket(np.concatenate(sets)), 1)
        if counts.any():
            yield rows(dict(enumerate(counts.reshape(parts, size))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for part, counts in zip(*(column.to_pylist() for column in batch.columns)):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.uint32)
        if sums:
            yield rows(sums)

    schema = "part int, counts binary"
    found = docs.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).toArrow()
    out = np.zeros((parts, size), np.uint32)
    for part, counts in zip(found["part"].to_pylist(), found["counts"].to_pylist()):
        out[part] = np.frombuffer(counts, np.uint32)
    return out.ravel()


def _points(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """For every ``row`` the digest and size of its text's set, its first n-grams and its point."""
    spread = docs.sparkSession.sparkContext.broadcast(_spread(docs, words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, sets in ngram_sets(batch, "text", words):
                firsts, points = [], []
                for found in sets:
                    need = len(found) - -(-percent * len(found) // 100) + 1 if len(found) else 0
                    rarest = np.argsort(spread.value[_bucket(found)], kind="stable")
                    firsts.append(found[rarest[:need]])
                    points.append(np.bincount((found >> np.uint64(20)).astype(np.int64) % GROUPS, minlength=GROUPS).astype("<u4").tobytes())
                ranges = np.concatenate([[0], np.cumsum([len(f) for f in firsts])])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([_digest(s) for s in sets]), pa.array([len(s) for s in sets], pa.int64()),
                     nested(signed(np.concatenate(firsts)), ranges), pa.array(points)],
                    names=["row", "digest", "n_shingles", "firsts", "point"])

    return docs.select("row", "text").mapInArrow(run, StructType([
        docs.schema["row"], StructField("digest", BinaryType()), StructField("n_shingles", LongType()),
        StructField("firsts", ArrayType(LongType())), StructField("point", BinaryType())]))


def _allowed(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sizes and summed minima allow the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u4").reshape(-1, GROUPS) for c in (2, 3))
            fits = np.minimum(left, right).sum(1, dtype=np.int64) * (100 + percent) >= percent * (left.sum(1, dtype=np.int64) + right.sum(1, dtype=np.int64))
            yield batch.select(["a", "b"]).filter(pa.array(fits))

    for column in ("n_shingles", "point"):
        for side in ("a", "b"):
            pairs = pairs.join(classes.select(F.col("node").alias(side), F.col(column).alias(f"{column}_{side}")), side)
        if column == "n_shingles":
            pairs = pairs.where(100 * F.least("n_shingles_a", "n_shingles_b") >= percent * F.greatest("n_shingles_a", "n_shingles_b")).select("a", "b")
    return pairs.select("a", "b", "point_a", "point_b").mapInArrow(run, "a bigint, b bigint")


def _compare(pairs: DataFrame, classes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, found in ngram_sets(batch, "text", words):
                ranges = np.concatenate([[0], np.cumsum([len(f) for f in found])])
                yield pa.RecordBatch.from_arrays([pa.array([_digest(f) for f in found]), nested(signed(np.concatenate(found)), ranges)],
                                                 names=["digest", "grams"])

    asked = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node"))).distinct()
    wanted = asked.join(classes.select("node", "digest", F.col("row").alias("_row")), "node")
    texts = docs.join(wanted.select("_row").distinct(), docs["row"].eqNullSafe(F.col("_row")), "left_semi").select("text")
    found = texts.mapInArrow(run, "digest binary, grams array<bigint>").dropDuplicates(["digest"])
    own = materialize(found.join(wanted, "digest").select("node", "grams"))
    left = own.select(F.col("node").alias("a"), F.col("grams").alias("grams_a"))
    right = own.select(F.col("node").alias("b"), F.col("grams").alias("grams_b"))
    shared = F.size(F.array_intersect("grams_a", "grams_b"))
    alike = 100 * shared >= percent * (F.size("grams_a") + F.size("grams_b") - shared)
    return pairs.join(left, "a").join(right, "b").where(alike).select("a", "b")


def allowed_pairs(points: np.ndarray, sizes: np.ndarray, component: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of different components whose summed minima allow the similarity.

    The tree has leaves of points that are near in size and in their largest
    coordinates, each with the maxima of its points; upper levels join leaves.
    """
    if component.min() == component.max():
        return
    order = np.lexsort((component, points.argmax(1), sizes))
    points, sizes, component = points[order], sizes[order], component[order]
    starts = np.arange(0, len(points), LEAF)
    levels = [np.maximum.reduceat(points, starts)]
    least = [np.minimum.reduceat(sizes, starts)]
    while len(levels[-1]) > 1:
        joined = np.arange(0, len(levels[-1]), LEAF)
        levels.append(np.maximum.reduceat(levels[-1], joined))
        least.append(np.minimum.reduceat(least[-1], joined))
    for i, point in enumerate(points):
        nodes = np.zeros(1, np.int64)
        for level in range(len(levels) - 1, -1, -1):
            # overlap * (100 + percent) >= percent * (size + size) is the similarity in other words
            bound = np.minimum(levels[level][nodes], point).sum(1)
            nodes = nodes[bound * (100 + percent) >= percent * (sizes[i] + least[level][nodes])]
            width = len(levels[level - 1]) if level else len(points)
            nodes = (nodes[:, None] * LEAF + np.arange(LEAF)).ravel()
            nodes = nodes[nodes < width]
        nodes = nodes[(nodes > i) & (component[nodes] != component[i])]
        fits = np.minimum(points[nodes], point).sum(1) * (100 + percent) >= percent * (sizes[i] + sizes[nodes])
        if fits.any():
            yield np.full(fits.sum(), order[i]), order[nodes[fits]]


def _tree_pairs(blocks: DataFrame, percent: int) -> DataFrame:
    """Pairs that the trees of all blocks allow; a large block is cut into parts that meet in pairs.

    Two classes can meet in many blocks.  A block leaves out the pairs that
    share a lower one, as far as both classes name it in ``named``; the lowest
    block of a pair always gives it.
    """
    sizes = blocks.groupBy("gram").agg(F.ceil(F.count(F.lit(1)) / PART).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    dealt = (blocks.join(sizes, "gram").withColumn("own", part)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")))

    def pairs_of(rows: pd.DataFrame, edges: np.ndarray) -> pd.DataFrame:
        node, size, component = (rows[c].to_numpy(np.int64) for c in ("node", "n_shingles", "component"))
        points = np.frombuffer(b"".join(rows["point"]), "<u4").reshape(-1, GROUPS).astype(np.int64)
        grams, named = rows["gram"].to_numpy(np.int64), np.array(rows["named"].tolist(), np.int64).reshape(-1, NAMED)
        found = [np.zeros((2, 0), np.int64)]
        for begin, end in zip(edges[:-1], edges[1:]):
            block = slice(begin, end)
            for a, b in allowed_pairs(points[block], size[block], component[block], percent):
                lower = named[block][a[0]]
                first = ~np.isin(named[block][b], lower[lower < grams[begin]]).any(1)
                found.append(node[block][np.stack([a[first], b[first]])])
        a, b = np.concatenate(found, 1)
        return pd.DataFrame({"a": np.maximum(a, b), "b": np.minimum(a, b)})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Blocks are in order; the last one of a batch may go on in the next."""
        held = None
        for rows in batches:
            rows = rows if held is None else pd.concat([held, rows], ignore_index=True)
            key = rows[["gram", "i", "j"]].to_numpy()
            edges = np.flatnonzero(np.append(True, (key[1:] != key[:-1]).any(1)))
            held = rows.iloc[edges[-1]:]
            yield pairs_of(rows.iloc[:edges[-1]], edges)
        if held is not None:
            yield pairs_of(held, np.array([0, len(held)]))

    keys = ["gram", "i", "j"]
    ordered = dealt.select(*keys, "node", "component", "n_shingles", "point", "named").repartition(*keys).sortWithinPartitions(*keys)
    return ordered.mapInPandas(run, "a bigint, b bigint").distinct()


def _components(docs: DataFrame, words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The points of ``docs`` (``row``, ``text``), and for each digest the smallest ``first`` row that it is linked with."""
    points = materialize(_points(docs, words, percent))
    classes = materialize(points.where("n_shingles > 0").groupBy("digest").agg(
        F.min("row").alias("row"), F.first("n_shingles").alias("n_shingles"), F.first("firsts").alias("firsts"),
        F.first("point").alias("point")).withColumn("node", F.monotonically_increasing_id()))
    each = classes.select("node", F.explode("firsts").alias("gram"))
    shared = each.groupBy("gram").agg(F.min("node").alias("first"), F.max("node").alias("_last")).where("first < _last").drop("_last")
    members = materialize(each.join(shared, "gram"))

    # two centres for each block: the first class, and one that differs from block to block
    others = members.groupBy("gram").agg(F.min_by("node", F.xxhash64("node", "gram")).alias("other"))
    centres = (members.join(others, "gram").select("node", F.explode(F.array("first", "other")).alias("centre"))
               .where("node != centre"))
    stars = centres.select(F.greatest("node", "centre").alias("a"), F.least("node", "centre").alias("b")).distinct()
    stars = materialize(_allowed(stars, classes, percent))
    links = materialize(_compare(stars, classes, docs, words, percent))
    found = materialize(connected_components(links))
    # similar sets are at most one level of size apart; they meet at the level of the larger one
    level = F.floor(F.log("n_shingles") / float(np.log(100 / percent))) if percent < 100 else F.col("n_shingles")
    placed = (members.join(found, "node", "left").join(classes.select("node", "n_shingles"), "node")
              .select("gram", "node", F.coalesce("component", "node").alias("component"), F.explode(F.array(level, level + 1)).alias("level")))
    # of blocks with the same classes one is enough
    summed = placed.groupBy("gram", "level").agg(
        F.min("component").alias("_a"), F.max("component").alias("_b"), F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64("node")).alias("x"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y"))
    open_blocks = summed.where("_a < _b").groupBy("n", "x", "y").agg(F.min(F.struct("gram", "level")).alias("k")).select("k.*")
    blocks = placed.join(open_blocks, ["gram", "level"])
    blocks = materialize(blocks.select(F.xxhash64("gram", "level").alias("gram"), "node", "component"))
    padding = F.array_repeat(F.lit((1 << 63) - 1), NAMED)
    named = blocks.groupBy("node").agg(F.slice(F.concat(F.sort_array(F.collect_list("gram")), padding), 1, NAMED).alias("named"))
    pairs = _tree_pairs(blocks.join(named.join(classes.select("node", "n_shingles", "point"), "node"), "node"), percent)
    more = materialize(_compare(materialize(pairs.join(stars, ["a", "b"], "left_anti")), classes, docs, words, percent))
    if more.count():
        known = found.select(F.col("node").alias("a"), F.col("component").alias("b"))
        found = materialize(connected_components(known.unionByName(more)))

    named = classes.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("row").alias("first"))
    return points, named.join(names, "component").select("digest", "first")


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, id_column: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id of the documents it is linked with."""
    points, of_class = _components(docs.select(F.col(id_column).cast("bigint").alias("row"), F.col(text).alias("text")), words, percent)
    return (points.select(F.col("row").alias("doc_id"), "n_shingles", "digest").join(of_class, "digest", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(F.col("doc_id")).alias("component_id")))


def one_of_each(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id, with all its columns.

    ``docs`` must be read from Parquet files: a row is known by its file and
    its place there, so rows that share an id or have none are told apart.
    Texts without words stay.
    """
    place = [F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place")]
    doc_id = F.col(id_column).cast("bigint")
    keyed = docs.select(F.struct(doc_id.isNull().alias("without_id"), doc_id.alias("doc_id"), *place).alias("row"), F.col(text).alias("text"))
    points, of_class = _components(keyed, WORDS, PERCENT)
    later = (points.select("row", "digest").join(of_class, "digest").where(F.col("row") != F.col("first"))
             .select(F.col("row.file").alias("_file"), F.col("row.place").alias("_place")))
    file, at = place
    return (docs.withColumns({"_own_file": file, "_own_place": at})
            .join(later, (F.col("_own_file") == F.col("_file")) & (F.col("_own_place") == F.col("_place")), "left_anti")
            .drop("_own_file", "_own_place"))


def group_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of ``documents`` that share nine tenths of their three-word sequences."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), words=3, percent=90)
