"""Document fingerprints: the smallest hashes of a text's word shingles.

A fingerprint holds the ``SIZE`` smallest distinct 64-bit hashes of all runs
of ``WORDS`` words.  Fingerprints of parts merge to that of the whole.  They
estimate resemblance, containment and the number of distinct shingles.

A text with fewer words has one shingle of all of them.  Null texts count as
empty; a text without words has an empty fingerprint, which is like another
empty one (1) and unlike all others (0).
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.arrays import shingle_hashes, slices, span_hashes, word_spans

SIZE = 128
WORDS = 5
#: Bytes of text that a task orders at once, about, and the most parts a table is cut into.
PART_BYTES = 8 << 20
MOST_PARTS = 5000


def sketches(texts: pa.Array, words: int = WORDS, size: int = SIZE) -> list[np.ndarray]:
    """The sorted smallest hashes of every text."""
    out = []
    for _, data, bounds in slices(pa.RecordBatch.from_arrays([texts], names=["text"]), "text"):
        starts, ends, of_text = word_spans(data, bounds)
        hashes, ranges = shingle_hashes(span_hashes(data, starts, ends), of_text, words)
        out += [np.unique(hashes[a:b])[:size] for a, b in zip(ranges[:-1], ranges[1:])]
    return out


def merged(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> np.ndarray:
    """Fingerprint of two parts together."""
    return np.union1d(a, b)[:size]


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of the shingles of either text that both have."""
    both = merged(a, b, size)
    if not len(both):
        return 1.0
    return len(np.intersect1d(np.intersect1d(a, b, True), both, True)) / len(both)


def distinct_shingles(a: np.ndarray, size: int = SIZE) -> float:
    """Estimated number of distinct shingles; exact below ``size``."""
    return float(len(a)) if len(a) < size else (size - 1) * 2.0 ** 64 / float(a[size - 1])


def containment(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of the shingles of ``a`` that ``b`` has too."""
    if not len(a):
        return 1.0
    shared = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return min(1.0, shared / distinct_shingles(a, size))


def written(sketch: np.ndarray) -> str:
    return base64.b64encode(sketch.astype(">u8").tobytes()).decode()


def read(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), ">u8").astype(np.uint64)


def in_order(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Parts of the table in ascending order of the id, each followed by the first row of the next part.

    The last part is followed by the very first row.  Rows without an id come
    first; rows of one id are ordered by text.  Columns: ``part``, ``after``
    (whether the row only follows), ``place``, ``doc_id`` and ``text``.
    """
    place = F.coalesce(F.col(id_column).cast("bigint"), F.lit(-(1 << 63)))
    rows = docs.select(place.alias("place"), F.col(id_column).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = min(MOST_PARTS, 1 + total // PART_BYTES)
    shares = [i / parts for i in range(1, parts)]
    inner = rows.agg(F.percentile_approx("place", shares, 20 * parts)).first()[0] if shares else []
    edges = [-float("inf"), *sorted({0.0, *map(float, inner or [])}), float("inf")]
    cut = Bucketizer(splits=edges, inputCol="double", outputCol="part", handleInvalid="keep")
    dealt = cut.transform(rows.withColumn("double", F.col("place").cast("double"))).drop("double")
    firsts = sorted(tuple(r) for r in dealt.groupBy("part").agg(F.min("place")).collect())
    before = docs.sparkSession.createDataFrame(
        [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)], "place bigint, part double")
    follow = rows.join(F.broadcast(before), "place").select("part", F.lit(True).alias("after"), "place", "doc_id", "text")
    return (dealt.select("part", F.lit(False).alias("after"), "place", "doc_id", "text").unionByName(follow)
            .repartition(len(firsts) or 1, "part").sortWithinPartitions("part", "after", "place", "text"))


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int | None], list[str]]]:
    """Up to a few hundred rows of one part at a time, with one more text at the end: that of the next row."""
    ids, texts, part, size = [], [], None, 0
    for batch in batches:
        for i in range(batch.num_rows):
            row_part, after, doc_id = (batch.column(c)[i].as_py() for c in (0, 1, 3))
            if row_part != part:
                ids, texts, part, size, ended = [], [], row_part, 0, False
            if ended:
                continue
            texts.append(batch.column(4)[i].as_py())
            size += len(texts[-1])
            if after or size > PART_BYTES // 4:
                if ids:
                    yield ids, texts
                ids, texts, size, ended = [], texts[-1:], len(texts[-1]), after
            if not after:
                ids.append(doc_id)


def fingerprint_edits(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited copy that ends as the next document begins."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _pairs(batches):
            edited = [t[:len(t) - len(t) // 2] + following[:len(t) // 2] for t, following in zip(texts, texts[1:])]
            own, changed = sketches(pa.array(texts, pa.string())), sketches(pa.array(edited, pa.string()))
            yield pa.RecordBatch.from_arrays([
                pa.array(ids, pa.int64()), pa.array([len(t) for t in texts[:-1]], pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
                pa.array([written(a) for a in own[:-1]]), pa.array([written(a) for a in changed]),
                pa.array([resemblance(a, b) for a, b in zip(own, changed)], pa.float64()),
                pa.array([resemblance(a, b) for a, b in zip(own, own[1:])], pa.float64())],
                names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return in_order(docs, id_column, text).mapInArrow(
        run, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all ``documents`` and of their edited copies."""
    return fingerprint_edits(spark.read.parquet(f"{root}/documents.parquet"))
