"""Find and remove passages that documents repeat from one another.

Texts are cut into chunks where the gear rolling hash of the bytes before a
word is smaller than at the words around it.  The cuts depend on the content
near them alone, so an insertion moves few of them.  Chunks are compared by
digest.  The document with the smallest id keeps a chunk; where later ones
have ``LEAST_WORDS`` words or more in a row in such chunks, that run is a
repeated passage.  Shorter ones, such as licence lines, stay.

Null texts count as empty.  Rows of one id are one document: they never
repeat each other.  Rows without an id are never changed and keep nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.llm.arrays import mixed, nested, padded, signed, slices, span_hashes, word_spans
from pitchside.sources.storage import materialize

#: Words to each side whose hashes a cut must undercut; chunks have 7 words on average.
REACH = 3
#: Words after which a chunk ends in any case, as where one word repeats.
MOST_WORDS = 16
#: Words in a row that make a repeated passage.
LEAST_WORDS = 24
#: Bytes that the rolling hash covers.
GEAR_BYTES = 16
GEAR = mixed(np.arange(1, 257, dtype=np.uint64))


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Rolling hash at every byte: each step shifts the hash by a bit and adds the byte's gear.

    Windows of 1, 2, 4 bytes and so on are joined, which gives the same sums.
    """
    hashes, width = GEAR[data], 1
    while width < GEAR_BYTES:
        longer = hashes.copy()
        longer[width:] += hashes[:-width] << np.uint64(width)
        hashes, width = longer, 2 * width
    return hashes


def chunk_starts(data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, of_text: np.ndarray) -> np.ndarray:
    """Whether a chunk starts at each word; the first word of a text always starts one.

    Hashes and comparisons end at the bounds of a text, so its chunks never depend on the texts beside it.
    """
    cut = np.zeros(len(starts), bool)
    if not len(starts):
        return cut
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(of_text))
    apart, begin = padded(data, bounds, 0x20, GEAR_BYTES)
    rolled = mixed(gear_hashes(apart)[starts - bounds[text] + begin[text] - 1])
    least = np.ones(len(starts), bool)
    for away in range(1, REACH + 1):
        other = text[away:] != text[:-away]
        least[away:] &= other | (rolled[away:] < rolled[:-away])
        least[:-away] &= other | (rolled[:-away] <= rolled[away:])
    cut |= least
    cut[of_text[:-1][np.diff(of_text) > 0]] = True
    places = np.arange(len(cut))
    cut[(places - np.maximum.accumulate(np.where(cut, places, 0))) % MOST_WORDS == 0] = True
    return cut


def chunks(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """For every text its chunks: digests, words and the bytes where they start."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, bounds in slices(batch, "text"):
                starts, ends, of_text = word_spans(data, bounds)
                first = np.flatnonzero(chunk_starts(data, bounds, starts, of_text))
                after = np.append(first[1:], len(starts))
                digests = span_hashes(data, starts[first], ends[after - 1])
                ranges = np.searchsorted(first, of_text)
                begin = starts[first] - np.repeat(bounds[:-1], np.diff(ranges))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), nested(signed(digests), ranges),
                     nested((after - first).astype(np.int32), ranges), nested(begin.astype(np.int32), ranges)],
                    names=["doc_id", "text_hash", "digests", "words", "starts"])

    rows = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.xxhash64(F.col(text)).alias("text_hash"),
                       F.col(text).alias("text"))
    return rows.where("doc_id is not null").mapInArrow(
        run, "doc_id bigint, text_hash bigint, digests array<bigint>, words array<int>, starts array<int>")


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                      least_words: int = LEAST_WORDS) -> DataFrame:
    """Passages that a document repeats from documents with smaller ids.

    ``start_byte`` and ``end_byte`` (null: the end of the text) bound the
    passage, ``source_ids`` are the documents that keep its chunks.
    """
    cut = materialize(chunks(docs, id_column, text))
    each = cut.select("doc_id", "text_hash", F.posexplode("digests").alias("place", "digest"))
    holders = (each.groupBy("digest").agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("_last"))
               .where("source_id < _last").drop("_last"))
    again = (each.join(holders, "digest").where("source_id < doc_id")
             .groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("place", "source_id")).alias("found")))
    lists = again.join(cut.dropDuplicates(["doc_id", "text_hash"]), ["doc_id", "text_hash"])
    one = lists.select("doc_id", "text_hash", F.explode("found").alias("f"), "words", "starts").select(
        "doc_id", "text_hash", "f.place", "f.source_id", F.get("words", F.col("f.place")).alias("words"),
        F.get("starts", F.col("f.place")).alias("start_byte"), F.get("starts", F.col("f.place") + 1).alias("end_byte"))
    in_text = Window.partitionBy("doc_id", "text_hash").orderBy("place")
    runs = one.withColumn("run", F.col("place") - F.row_number().over(in_text))
    return (runs.groupBy("doc_id", "text_hash", "run")
            .agg(F.min("start_byte").alias("start_byte"), F.max_by("end_byte", "place").alias("end_byte"),
                 F.sum("words").alias("n_words"), F.array_sort(F.collect_set("source_id")).alias("source_ids"))
            .where(F.col("n_words") >= least_words).drop("run"))


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without passages that they repeat; those left without a word go.

    All other columns stay as they are.
    """
    spans = (repeated_passages(docs, id_column, text)
             .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
             .agg(F.array_sort(F.collect_list(F.struct("start_byte", "end_byte"))).alias("_spans")))
    same = (F.col(id_column).cast("bigint") == F.col("_id")) & (F.xxhash64(F.col(text)) == F.col("_hash"))
    raw = F.encode(F.col(text), "utf-8")

    def keep(span, i):
        """The bytes between the end of the passage before and the start of this one."""
        begin = F.coalesce(F.get("_spans", i - 1)["end_byte"], F.lit(0))
        return F.decode(F.substring(raw, begin + 1, span["start_byte"] - begin), "utf-8")

    last = F.element_at("_spans", -1)["end_byte"]
    rest = F.when(last.isNotNull(), F.decode(F.substring(raw, last + 1, F.octet_length(F.col(text))), "utf-8")).otherwise("")
    cleaned = F.when(F.col("_spans").isNull(), F.col(text)).otherwise(
        F.concat(F.array_join(F.transform("_spans", keep), ""), rest))
    return (docs.join(spans, same, "left").withColumn(text, cleaned)
            .where(F.col("_spans").isNull() | F.col(text).rlike(r"[^\x20\x09-\x0D]")).drop("_id", "_hash", "_spans"))


def find_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Passages that ``documents`` repeat from one another, with the documents that keep them."""
    return repeated_passages(spark.read.parquet(f"{root}/documents.parquet")).drop("text_hash")
