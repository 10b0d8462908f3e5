"""Find phrases whose words occur together more often than their parts suggest.

Phrases of two words and more are counted inside pieces of text that end at
punctuation or a line's end.  A phrase scores by how often it occurs against
what its parts would give by chance, at the cut where that is least.  Phrases
that only ever occur inside a longer one are dropped.

Counting takes three passes over the texts: words, pairs by their hashes, and
all phrases.  A phrase can't be frequent unless all the pairs in it are, nor a
pair unless its words are, so each pass leaves out what the one before ruled
out.  Tasks know the frequent ones from a bitmap of fixed size.  A phrase that
meets another's bit is merely counted for nothing, so results never depend on it.

The counts of frequent phrases are kept as streams.  In the order of first
parts they are merged with the phrases to be scored, then again in the order
of the remaining parts, and once more with the phrases that longer ones
contain.  All three are sort-merge joins on one row a phrase.

Everything is counted apart for each language; null counts as ``und``.  Null
and empty texts have no phrases.  Repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.llm.arrays import LOWER, mixed, signed, slices, span_hashes
from pitchside.sources.storage import materialize

LONGEST = 5
LEAST_COUNT = 100
REPORTED = 2000
#: Percent of a phrase's occurrences that lie in one longer phrase where it is dropped.
COVERED_PERCENT = 100

NO_LANGUAGE = "und"
IS_BREAK = np.zeros(256, bool)
IS_BREAK[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = True
IS_GAP = IS_BREAK.copy()
IS_GAP[[0x20, 0x09]] = True

#: Bits of the map of frequent phrases: 8 MB.
MAP_BITS = 1 << 26
#: Bits by which pairs are told apart before their words are needed.
PAIR_BITS = np.uint64((1 << 40) - 1)
#: Distinct phrases that a task holds before it hands them on.
HELD_PHRASES = 500_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class _Words:
    """Words of many lower-cased texts: their hashes, and their bytes with one space after each."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, salts: np.ndarray) -> None:
        gap = IS_GAP[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[bounds] = True
        begins, ends = ~gap, ~gap
        begins[1:] &= gap[:-1] | edge[1:-1]
        ends[:-1] &= gap[1:] | edge[1:-1]
        starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        lengths = stops - starts
        self.of_text = np.searchsorted(bounds, starts, "right") - 1
        piece = np.cumsum(IS_BREAK[data])[starts] + self.of_text
        self.ends_piece = np.ones(len(starts), bool)
        self.ends_piece[:-1] = piece[1:] != piece[:-1]
        self.hashes = mixed(span_hashes(data, starts, stops) * _FACTOR + salts[self.of_text]) if len(starts) else np.zeros(0, np.uint64)
        self.at = np.concatenate([[0], np.cumsum(lengths + 1)])
        self.spaced = np.full(self.at[-1], 0x20, np.uint8)
        self.spaced[np.arange(lengths.sum()) + np.repeat(np.arange(len(starts)), lengths)] = data[~gap]

    def phrase_hashes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the phrase that begins at each word, and whether it lies in one piece."""
        count = max(0, len(self.hashes) - length + 1)
        out, whole = self.hashes[:count].copy(), np.ones(count, bool)
        for j in range(1, length):
            out = mixed(out * _FACTOR + self.hashes[j:count + j])
            whole &= ~self.ends_piece[j - 1:count + j - 1]
        return out, whole

    def texts(self, first: np.ndarray, length: int) -> pa.Array:
        """The phrases that begin at these words, joined by spaces."""
        begin, end = self.at[first], self.at[first + length] - 1
        offsets = np.concatenate([[0], np.cumsum(end - begin)])
        taken = np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], end - begin)
        return pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(self.spaced[taken]))


def _has(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = (hashes & np.uint64(64 * len(bits) - 1)).astype(np.int64)
    return (bits[place >> 6] >> (place & 63).astype(np.uint64)) & np.uint64(1) == 1


def _words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Words, pa.Array]]:
    """The words of some texts at a time, with the language of each text."""
    for batch in batches:
        for part, data, bounds in slices(batch, "text"):
            languages = part.column(0)
            names = languages.dictionary_encode()
            name_bytes = [str(v).encode() for v in names.dictionary.to_pylist()]
            name_bounds = np.concatenate([[0], np.cumsum([len(b) for b in name_bytes])])
            salts = span_hashes(np.frombuffer(b"".join(name_bytes), np.uint8), name_bounds[:-1], name_bounds[1:])
            yield _Words(LOWER[data], bounds, salts[names.indices.to_numpy()]), languages


def _merged(held: list[pa.Table]) -> pa.Table:
    """One row for each key, with the sum of its counts."""
    table = pa.concat_tables(held).combine_chunks()
    _, example, place = np.unique(table["key"].to_numpy(), return_index=True, return_inverse=True)
    counts = np.bincount(place, table["n"].to_numpy()).astype(np.int64)
    return table.take(pa.array(example)).drop(["n"]).append_column("n", pa.array(counts))


def _summed(tables: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
    """The tables with counts of equal keys added up, as far as a task can hold them."""
    held, rows = [], 0
    for table in tables:
        held.append(table)
        rows += len(table)
        if rows > HELD_PHRASES:
            held = [_merged(held)]
            rows = len(held[0])
            if rows > HELD_PHRASES // 2:
                yield from held[0].combine_chunks().to_batches()
                held, rows = [], 0
    if held:
        yield from _merged(held).to_batches()


def phrase_counts(texts: DataFrame, lengths: range, pairs: np.ndarray | None = None) -> DataFrame:
    """How often each phrase of these lengths occurs, by ``lang``; without those that hold a pair missing in the map ``pairs``."""
    shared = None if pairs is None else texts.sparkSession.sparkContext.broadcast(pairs)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for words, languages in _words_of(batches):
            if shared is not None:
                hashes, whole = words.phrase_hashes(2)
                known = whole & _has(shared.value, hashes)
            for length in lengths:
                hashes, whole = words.phrase_hashes(length)
                if shared is not None:
                    for j in range(length - 1):
                        whole &= known[j:len(whole) + j]
                first = np.flatnonzero(whole)
                keys, example, counts = np.unique(hashes[first], return_index=True, return_counts=True)
                first = first[example]
                yield pa.table({"lang": languages.take(pa.array(words.of_text[first])), "phrase": words.texts(first, length),
                                "key": signed(keys), "n": counts})

    return (texts.mapInArrow(lambda batches: _summed(found(batches)), "lang string, phrase string, key bigint, n bigint")
            .groupBy("lang", "phrase").agg(F.min("key").alias("key"), F.sum("n").alias("n")))


def pair_counts(texts: DataFrame, words: np.ndarray) -> DataFrame:
    """How often pairs of words in the map ``words`` occur, by the low bits of their keys alone.

    Two pairs may share these bits, so the counts can only be too high.
    """
    shared = texts.sparkSession.sparkContext.broadcast(words)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for words, _ in _words_of(batches):
            hashes, whole = words.phrase_hashes(2)
            known = _has(shared.value, words.hashes)
            keys, counts = np.unique(hashes[whole & known[:-1] & known[1:]] & PAIR_BITS, return_counts=True)
            yield pa.table({"key": signed(keys), "n": counts})

    return texts.mapInArrow(lambda batches: _summed(found(batches)), "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


def frequency_map(phrases: DataFrame) -> np.ndarray:
    """Bitmap of the keys of ``phrases``, of fixed size whatever their number."""
    place = F.col("key").bitwiseAND(MAP_BITS - 1)
    bit = F.expr(f"shiftleft(1L, cast((key & {MAP_BITS - 1}) % 64 as int))")
    found = phrases.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(MAP_BITS // 64, np.uint64)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits


def _joined(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def scored_phrases(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Every phrase of two words and more with the cut at which it scores least.

    ``counts`` has ``lang``, ``phrase`` and ``n`` of all frequent phrases and
    words, ``totals`` the number of all words by ``lang``.
    """
    words = F.split("phrase", " ")
    phrases = counts.where(F.size(words) > 1).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))
    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
            .select("lang", "phrase", "a", "k", _joined(F.col("words"), 1, F.col("k")).alias("first"),
                    _joined(F.col("words"), F.col("k") + 1, F.size("words") - F.col("k")).alias("rest")))
    in_first = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    in_rest = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    joined = cuts.join(in_first.hint("merge"), ["lang", "first"]).join(in_rest.hint("merge"), ["lang", "rest"]).join(totals, "lang")
    wide = {c: f"cast({c} as decimal(19, 0))" for c in ("a * 1000", "total", "l", "r")}
    score = F.expr(f"({wide['a * 1000']} * {wide['total']}) div ({wide['l']} * {wide['r']})")
    least = joined.groupBy("lang", "phrase", "a", "total").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return least.select("lang", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")


def most_in_longer(counts: DataFrame) -> DataFrame:
    """For every phrase inside longer ones, how often the most frequent of them occurs."""
    words = F.col("words")
    size = F.size(words)
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda length: F.transform(
        F.sequence(F.lit(1), size - length + 1), lambda start: _joined(words, start, length))))
    longer = counts.select("lang", "n", F.split("phrase", " ").alias("words")).where(size > 2)
    return longer.select("lang", "n", F.explode(inner).alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("longer"))


def mine_phrases(docs: DataFrame, text: str = "text", language: str = "lang", least_count: int = LEAST_COUNT,
                 reported: int = REPORTED) -> DataFrame:
    """The best phrases of two to ``LONGEST`` words by language, ranked from 1."""
    texts = docs.select(F.coalesce(F.col(language).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text).alias("text"))
    often = F.col("n") >= least_count
    all_words = materialize(phrase_counts(texts, range(1, 2)))
    words = all_words.where(often)
    pairs = frequency_map(pair_counts(texts, frequency_map(words)).where(often))
    counts = words.unionByName(materialize(phrase_counts(texts, range(2, LONGEST + 1), pairs).where(often)))
    totals = all_words.groupBy("lang").agg(F.sum("n").alias("total"))

    scored = scored_phrases(counts, totals).join(most_in_longer(counts).hint("merge"), ["lang", "phrase"], "left")
    kept = scored.where(F.col("longer").isNull() | (100 * F.col("longer") < COVERED_PERCENT * F.col("a"))).drop("longer")
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    in_part = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= reported)
    best = in_part.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint"))
    return best.where(F.col("rank") <= reported).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def mine_documents(spark: SparkSession, root: str) -> DataFrame:
    """The best phrases of each language in ``documents``."""
    return mine_phrases(spark.read.parquet(f"{root}/documents.parquet"))
