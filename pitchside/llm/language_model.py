"""Score texts by prediction by partial matching, next to a word-frequency score.

The model is a table of byte contexts of up to ``ORDER`` bytes.  A context
predicts the bytes that followed it in training; for others it escapes to the
context one byte shorter, in which the bytes already predicted are excluded.
Every context seen ``LEAST_SEEN`` times counts, so the model grows with the
corpus.  The end of a text is a symbol too, so the scores of all texts are one
distribution.

The base score takes each word's smoothed share of all training words.  The
most frequent words, and the most frequent bytes in context, are looked up in
tables of bounded size that every task has, all others by a join.

Null texts count as empty: they hold the end alone.  Repeated rows are scored
each; a row without an id counts as training text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.llm.arrays import LOWER, nested, padded, signed, slices, span_hashes, word_spans
from pitchside.sources.storage import materialize

ORDER = 5
LEAST_SEEN = 2
FREQUENT_WORDS = 200_000
FREQUENT_CODES = 400_000
#: No UTF-8 text has this byte; it stands for the end of a text and for what lies before its start.
END = 0xFF
#: Distinct counts that a task holds.
HELD_COUNTS = 2_000_000


def _totals(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    values, place = np.unique(np.concatenate([v for v, _ in found]), return_inverse=True)
    return values, np.bincount(place, np.concatenate([n for _, n in found])).astype(np.int64)


def _contexts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each byte of the texts, and each end, with the ``ORDER`` bytes before it, as one number."""
    stream, starts = padded(data, bounds, END, ORDER)
    codes = np.zeros(len(stream) - ORDER, np.uint64)
    for j in range(ORDER + 1):
        codes = (codes << np.uint64(8)) | stream[j:len(stream) - ORDER + j]
    counted = np.zeros(len(stream), bool)
    counted[starts + np.diff(bounds)] = True
    return codes[((stream != END) | counted)[ORDER:]]


def corpus_counts(docs: DataFrame) -> DataFrame:
    """Counts of all words (kind 0) and byte contexts (kind 1) of the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {0: [], 1: []}

        def out(kind: int) -> pa.RecordBatch:
            values, counts = _totals(held[kind])
            held[kind] = []
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(values), kind, np.int32)), pa.array(signed(values)), pa.array(counts)],
                                              names=["kind", "key", "n"])

        for batch in batches:
            for _, data, bounds in slices(batch, "text"):
                lowered = LOWER[data]
                starts, ends, _ = word_spans(lowered, bounds)
                for kind, values in ((0, span_hashes(lowered, starts, ends)), (1, _contexts(data, bounds))):
                    held[kind].append(np.unique(values, return_counts=True))
                    if sum(len(v) for v, _ in held[kind]) > HELD_COUNTS:
                        held[kind] = [_totals(held[kind])]
                        if len(held[kind][0][0]) > HELD_COUNTS // 2:
                            yield out(kind)
        for kind in held:
            if held[kind]:
                yield out(kind)

    return docs.select("text").mapInArrow(run, "kind int, key bigint, n bigint").groupBy("kind", "key").agg(F.sum("n").alias("n"))


def byte_chances(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """Count and log10 probability of each byte in its context; a count of 0 asks for a byte not seen there."""
    chances = None
    for k in range(order + 1):
        codes = counts.groupBy(F.col("key").bitwiseAND((1 << 8 * (k + 1)) - 1).alias("key")).agg(F.sum("n").alias("n"))
        if chances is None:
            codes = codes.withColumn("shorter", F.lit(1 / 256))
        else:
            codes = codes.withColumn("suffix", F.col("key").bitwiseAND((1 << 8 * k) - 1)).join(
                chances.select(F.col("key").alias("suffix"), F.col("chance").alias("shorter")), "suffix")
        context, seen = Window.partitionBy("context"), F.col("n") > 0
        codes = codes.withColumn("context", F.shiftright("key", 8)).select(
            "key", "n", "shorter", F.sum("n").over(context).alias("total"), F.count(F.when(seen, 1)).over(context).alias("kinds"),
            F.sum(F.when(seen, F.col("shorter")).otherwise(0.0)).over(context).alias("excluded"))
        escape = F.when(F.col("kinds") == 256, 0.0).otherwise(F.col("kinds") / (2 * F.col("total")))
        chances = materialize(codes.select("key", "n", F.when(F.col("total") < LEAST_SEEN, F.col("shorter"))
                                           .when(seen, (F.col("n") - escape * F.col("total") / F.col("kinds")) / F.col("total"))
                                           .otherwise(escape * F.col("shorter") / (1 - F.col("excluded"))).alias("chance")))
    return chances.select("key", "n", F.log10("chance").alias("value"))


def most_frequent(counts: DataFrame, count: str, most: int) -> pa.Table:
    """Rows from the highest count down, whole counts at a time, up to ``most`` rows.

    Only how many rows have each count is sorted, not the rows.
    """
    many = counts.where(F.col(count) > 0).groupBy(F.col(count).alias("least")).agg(F.count(F.lit(1)).alias("rows"))
    down = many.withColumn("so_far", F.sum("rows").over(Window.orderBy(F.desc("least"))))
    least = down.where(F.col("so_far") <= most).agg(F.min("least")).first()[0]
    return counts.where(F.lit(False) if least is None else F.col(count) >= least).toArrow()


def _look_up(found: np.ndarray, keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys the sorted table has, and their values, 0 for others."""
    if not len(keys):
        return np.zeros(len(found), bool), np.zeros(len(found))
    place = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
    there = keys[place] == found
    return there, np.where(there, values[place], 0)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


def held_out(id_column: Column) -> Column:
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 10 == 0, F.lit(False))


def score_texts(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Both scores of every text, from what all texts that aren't held out hold."""
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), held_out(F.col(id_column)).alias("held_out"), F.col(text).alias("text"))
    training = rows.where("not held_out")
    counts = materialize(corpus_counts(training))
    words = counts.where("kind = 0").select(F.col("key").alias("word"), F.col("n").alias("c"))
    ends = training.count()
    total, kinds = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("c")).first()
    tokens, kinds = total + ends, kinds + (ends > 0)
    asked = corpus_counts(rows.where("held_out")).withColumn("n", F.lit(0).cast("bigint"))
    chances = byte_chances(materialize(counts.unionByName(asked).where("kind = 1")))
    top = most_frequent(words, "c", FREQUENT_WORDS).sort_by("word")
    codes = most_frequent(chances, "n", FREQUENT_CODES).sort_by("key")
    shared = spark.sparkContext.broadcast((top["word"].to_numpy(), np.log10(top["c"].to_numpy() + 0.1),
                                           codes["key"].to_numpy(), codes["value"].to_numpy()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_keys, word_values, code_keys, code_values = shared.value
        for batch in batches:
            for part, data, bounds in slices(batch, "text"):
                in_context = signed(_contexts(data, bounds))
                of_byte = np.concatenate([[0], np.cumsum(np.diff(bounds) + 1)])
                common, score = _look_up(in_context, code_keys, code_values)
                lowered = LOWER[data]
                starts, ends_of, of_text = word_spans(lowered, bounds)
                found = signed(span_hashes(lowered, starts, ends_of))
                frequent, value = _look_up(found, word_keys, word_values)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), part.column(2), pa.array(np.diff(of_text) + 1),
                     pa.array(_sums(frequent.astype(np.int64), of_text)), pa.array(_sums(value, of_text)),
                     nested(found[~frequent], np.concatenate([[0], np.cumsum(~frequent)])[of_text]), pa.array(_sums(score, of_byte)),
                     nested(in_context[~common], np.concatenate([[0], np.cumsum(~common)])[of_byte])],
                    names=["row", "doc_id", "held_out", "n_tokens", "known", "base", "rare", "common_score", "rare_codes"])

    numbered = rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", "text")
    scored = materialize(numbered.mapInArrow(run, "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, known bigint, base double, "
                                                  "rare array<bigint>, common_score double, rare_codes array<bigint>"))
    values = (words.select(F.lit(0).alias("kind"), F.col("word").alias("key"), F.log10(F.col("c") + 0.1).alias("value"))
              .unionByName(chances.select(F.lit(1).alias("kind"), "key", "value")))

    def asked(name: str, kind: int) -> Column:
        return F.transform(name, lambda key: F.struct(F.lit(kind).alias("kind"), key.alias("key")))

    is_word = F.col("kind") == 0
    rare = (scored.select("row", F.explode(F.concat(asked("rare", 0), asked("rare_codes", 1))).alias("one")).select("row", "one.kind", "one.key")
            .join(values, ["kind", "key"], "left").groupBy("row")
            .agg(F.count(F.when(is_word, F.col("value"))).alias("more"),
                 F.sum(F.when(is_word, F.coalesce("value", F.log10(F.lit(0.1))))).alias("rest"),
                 F.sum(F.when(~is_word, F.col("value"))).alias("rare_score")))
    share = np.log10(tokens + 0.1 * (kinds + 1))
    own = F.coalesce("base", F.lit(0.0)) + F.coalesce("rest", F.lit(0.0)) + float(np.log10(ends + 0.1))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"), (own - F.col("n_tokens") * float(share)).alias("base_score"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Model and base scores of all ``documents``."""
    return score_texts(spark.read.parquet(f"{root}/documents.parquet"))
