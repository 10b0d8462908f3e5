"""Score texts for toxicity from the character n-grams of their words.

A word is the average of the vectors of its byte n-grams and of the word as a
whole; a linear softmax turns the average into a chance.  Vectors and softmax
are trained together.  Only some words make a text toxic, and labels don't
say which: training starts from all words of toxic texts, then keeps for each
of them the words that score highest.  A text's score follows from its most
toxic word, calibrated on the training texts.  A misspelt or inflected word
shares most n-grams with the known one.

Null texts and texts without words get the score of a text whose words say
nothing.  Repeated rows are scored each.  With labels of one kind only, every
score is the share of toxic texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from pitchside.llm.arrays import LOWER, mixed, padded, slices, span_hashes, word_spans

#: Labelled texts of each kind that the model is fitted on, at most.
TEXTS_PER_LABEL = 3000
BUCKETS = 1 << 18
DIMENSIONS = 4
GRAMS = (3, 4, 5)
#: Passes over the words in each round; each round picks the telling words anew.
ROUNDS = (2, 3, 3, 3)
BATCH_WORDS = 20_000
RATE = 0.5
FLOOR = -8.0


def _gram_buckets(stream: np.ndarray, n: int) -> np.ndarray:
    """Bucket of the ``n`` bytes from every place on."""
    codes = np.full(max(0, len(stream) - n + 1), n, np.uint64)
    for j in range(n):
        codes = (codes << np.uint64(8)) | stream[j:j + len(codes)]
    return (mixed(codes) & np.uint64(BUCKETS - 1)).astype(np.int32)


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lowered bytes with a space around every text, the spans of words in them, and the words of each text."""
    stream, _ = padded(LOWER[data], bounds, 0x20, 1)
    stream[np.isin(stream, [0x09, 0x0A, 0x0B, 0x0C, 0x0D])] = 0x20
    starts, ends, of_text = word_spans(data, bounds)
    shift = np.repeat(np.arange(1, len(bounds)), np.diff(of_text))
    return stream, starts + shift, ends + shift, of_text


class Model:
    def __init__(self, buckets: np.ndarray, bias: float, slope: float = 1.0, offset: float = 0.0):
        self.buckets, self.bias, self.slope, self.offset = buckets, bias, slope, offset

    def word_logits(self, stream: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        total = self.buckets[(span_hashes(stream, starts, ends) & np.uint64(BUCKETS - 1)).astype(np.int64)].astype(np.float64)
        count = np.ones(len(starts))
        for n in GRAMS:
            sums = np.concatenate([[0], np.cumsum(self.buckets[_gram_buckets(stream, n)], dtype=np.float64)])
            first = np.minimum(starts - 1, len(sums) - 1)
            last = np.maximum(first, ends + 2 - n)
            total += sums[last] - sums[first]
            count += last - first
        return total / count + self.bias

    def text_logits(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The highest logit of the words of each text."""
        stream, starts, ends, of_text = _words(data, bounds)
        out = np.full(len(bounds) - 1, FLOOR)
        has = np.diff(of_text) > 0
        if has.any():
            out[has] = np.maximum.reduceat(self.word_logits(stream, starts, ends), of_text[:-1][has])
        return np.maximum(out, FLOOR)

    def scores(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * self.text_logits(data, bounds) + self.offset)))


def _calibrate(logits: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through the labels, by Newton steps."""
    x, weights = np.stack([logits, np.ones(len(logits))], 1), np.array([1.0, 0.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag([0.05, 0.05])
        weights -= np.linalg.solve(curve, x.T @ (p - toxic) + 0.05 * (weights - [1.0, 0.0]))
    return float(max(weights[0], 1e-3)), float(weights[1])


def train(vocabulary: list[str], word: np.ndarray, text: np.ndarray, toxic: np.ndarray) -> Model:
    """Fit vectors and softmax to labelled texts, given as pairs of a ``word`` and a ``text`` that has it.

    Both are numbers: places in ``vocabulary`` and in ``toxic``.
    """
    if not vocabulary or toxic.all() or not toxic.any():
        share = np.clip(toxic.mean() if len(toxic) else 0.0, 0.001, 0.999)
        return Model(np.zeros(BUCKETS, np.float32), 0.0, 0.0, float(np.log(share / (1 - share))))
    raw = " ".join(vocabulary).encode()
    stream, starts, ends, _ = _words(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]))
    hashes, example = span_hashes(stream, starts, ends), np.arange(len(vocabulary))

    parts = [(np.arange(len(example)), (hashes[example] & np.uint64(BUCKETS - 1)).astype(np.int32))]
    for n in GRAMS:
        buckets, begin = _gram_buckets(stream, n), starts[example] - 1
        many = np.maximum(0, ends[example] + 2 - n - begin)
        place = np.repeat(begin - np.concatenate([[0], np.cumsum(many)[:-1]]), many) + np.arange(many.sum())
        parts.append((np.repeat(np.arange(len(example)), many), buckets[place]))
    owner, gram = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(owner, kind="stable")
    gram, ranges = gram[order], np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(example)))])

    random = np.random.default_rng(7)
    vectors = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax, bias = np.array([[-1.0] * DIMENSIONS, [1.0] * DIMENSIONS]), np.zeros(2)
    square = np.full(vectors.shape, 1e-4, np.float32)
    in_toxic = toxic[text]
    clean = np.bincount(word[~in_toxic], minlength=len(example)).astype(float)
    bad = np.bincount(word[in_toxic], minlength=len(example)).astype(float)

    for round_number, passes in enumerate(ROUNDS):
        if round_number:
            logits = model.word_logits(stream, starts[example], ends[example])[word[in_toxic]]
            best = np.full(len(toxic), -np.inf)
            np.maximum.at(best, text[in_toxic], logits)
            telling = logits >= best[text[in_toxic]] - 0.5
            bad = np.bincount(word[in_toxic][telling], minlength=len(example)).astype(float)
        for _ in range(passes):
            used = random.permutation(np.flatnonzero(bad + clean > 0))
            for at in range(0, len(used), BATCH_WORDS):
                batch = used[at:at + BATCH_WORDS]
                many = ranges[batch + 1] - ranges[batch]
                row = np.repeat(np.arange(len(batch)), many)
                ids = gram[np.repeat(ranges[batch] - np.concatenate([[0], np.cumsum(many)[:-1]]), many) + np.arange(many.sum())]
                mean = np.add.reduceat(vectors[ids], np.concatenate([[0], np.cumsum(many)[:-1]])) / many[:, None]
                scores = mean @ softmax.T + bias
                chance = 1 / (1 + np.exp(scores[:, 0] - scores[:, 1]))
                wrong = np.clip(chance * (bad + clean)[batch] - bad[batch], -20, 20)
                step = np.stack([-wrong, wrong], 1)
                touched, local = np.unique(ids, return_inverse=True)
                pull = (step @ softmax / many[:, None])[row]
                slope = np.stack([np.bincount(local, pull[:, d], len(touched)) for d in range(DIMENSIONS)], 1)
                square[touched] += slope ** 2
                vectors[touched] -= RATE * slope / np.sqrt(square[touched])
                softmax -= 0.1 * step.T @ mean / len(batch)
                bias -= 0.1 * step.mean(0)
        model = Model((vectors @ (softmax[1] - softmax[0])).astype(np.float32), float(bias[1] - bias[0]))
    highest = np.full(len(toxic), FLOOR)
    np.maximum.at(highest, text, model.word_logits(stream, starts, ends)[word])
    model.slope, model.offset = _calibrate(highest, toxic.astype(float))
    return model


def held_out(id_column: Column) -> Column:
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _words_of_labelled(docs: DataFrame, labels: DataFrame, texts_per_label: int) -> DataFrame:
    """Every ``word`` of the picked texts with the ``texts`` that have it; a text's number is odd if it is toxic.

    The null word has the texts without words.
    """
    known = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
    kinds = [known.where(F.col("toxic") == kind).select("doc_id", F.lit(kind).alias("kind")).distinct()
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts_per_label) for kind in (0, 1)]
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    words = F.array_distinct(F.regexp_extract_all(lowered, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)))
    number = F.shiftleft(F.xxhash64("doc_id", "text"), 1).bitwiseOR(F.col("kind").cast("bigint"))
    return (docs.join(F.broadcast(kinds[0].unionByName(kinds[1])), "doc_id").select(number.alias("text"), F.explode_outer(words).alias("word"))
            .groupBy("word").agg(F.collect_set("text").alias("texts")))


def _fit_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The model of the words of :func:`_words_of_labelled`, as one row."""
    batches = list(batches)
    if not batches:
        return
    found = pa.Table.from_batches(batches).sort_by("word").combine_chunks()
    vocabulary = found["word"].drop_null().to_pylist()
    word = np.repeat(np.arange(found.num_rows), pc.list_value_length(found["texts"]).to_numpy())
    numbers, text = np.unique(pc.list_flatten(found["texts"]).to_numpy(), return_inverse=True)
    real = word < len(vocabulary)
    model = train(vocabulary, word[real], text[real], numbers % 2 == 1)
    yield pa.RecordBatch.from_pylist([{"buckets": model.buckets.tobytes(), "bias": float(model.bias),
                                       "slope": model.slope, "offset": model.offset}])


def fit(docs: DataFrame, labels: DataFrame, texts_per_label: int = TEXTS_PER_LABEL) -> Model:
    """Train on labelled texts that aren't held out, up to a number of each label, picked by hash of the id.

    One task gets their distinct words, each once, and trains; only the model reaches the driver.  Repeated rows
    count once.
    """
    words = _words_of_labelled(docs, labels, texts_per_label).repartition(1)
    fitted = words.mapInArrow(_fit_words, "buckets binary, bias double, slope double, offset double").first()
    if fitted is None:  # there are no labelled texts
        return train([], np.array([], int), np.array([], int), np.array([], bool))
    return Model(np.frombuffer(fitted["buckets"], np.float32), fitted["bias"], fitted["slope"], fitted["offset"])


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """``score`` for every text, with all other columns of ``docs``; a column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, bounds in slices(batch, "text"):
                scores = pa.array(shared.value.scores(data, bounds))
                yield pa.RecordBatch.from_arrays([*part.columns, scores], names=[*part.schema.names, "score"])

    return docs.mapInArrow(run, StructType([*docs.schema, StructField("score", DoubleType())]))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all ``documents``, learnt from ``labels``."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    model = fit(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return score_texts(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                           (F.col("score") >= 0.7).cast("int").alias("predicted"))
