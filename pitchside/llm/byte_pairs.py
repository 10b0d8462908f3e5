"""Byte-pair encoding and decoding of whole texts with a stored vocabulary.

Each word is a doubly linked list of symbols.  A priority queue holds the
merges that its neighbours allow, by rank; entries whose symbols have changed
since are skipped.  Decoding joins the vocabulary strings of the ids.

The vocabulary file states how texts are split; this module supports the kind
with word ends (composed Unicode, lower case, white space dropped).  Null and
empty texts have no ids.  All other columns pass through untouched.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

VOCABULARY = "word_bpe_49k.json"
#: Encoded words that a task remembers; when full it starts anew.
REMEMBERED_WORDS = 200_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in vocabulary strings."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    other = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(other)) for b in range(256)]


class Codec:
    """Encoder and decoder for one vocabulary, given as the text of its file."""

    def __init__(self, stored: str):
        spec = json.loads(stored)
        model = spec["model"]
        self.ids = model["vocab"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.word_end = model["end_of_word_suffix"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = {content: np.array([i], "<u4").tobytes() for content, i in special.items()}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, special)) + ")")
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.strings = np.empty(1 + max([*self.ids.values(), *special.values()]), object)
        for string, i in [*self.ids.items(), *special.items()]:
            self.strings[i] = string
        self.letters = byte_letters()
        self.known: dict[str, bytes] = {}

    def _merge(self, word: str) -> bytes:
        symbols = [self.letters[b] for b in word.encode()]
        symbols[-1] += self.word_end
        size = len(symbols)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        queue = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] < size:
                pair = symbols[left], symbols[after[left]]
                if (rank := self.ranks.get(pair)) is not None:
                    heapq.heappush(queue, (rank, left, pair))

        for left in range(size - 1):
            offer(left)
        while queue:
            _, left, pair = heapq.heappop(queue)
            right = after[left]
            if right >= size or (symbols[left], symbols[right]) != pair:
                continue
            symbols[left] += symbols[right]
            symbols[right] = None
            after[left] = after[right]
            if after[right] < size:
                before[after[right]] = left
            offer(before[left])
            offer(left)
        return np.array([self.ids[s] for s in symbols if s is not None], "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 32-bit integers."""
        out = []
        for part in self.special_pattern.split(text):
            if part in self.special:
                out.append(self.special[part])
                continue
            lowered = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for word in self.words.findall(lowered):
                if (found := self.known.get(word)) is None:
                    if len(self.known) >= REMEMBERED_WORDS:
                        self.known.clear()
                    found = self.known[word] = self._merge(word)
                out.append(found)
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        return " ".join(self.strings[np.frombuffer(ids, "<u4")].tolist())


def _map(docs: DataFrame, path: str, make, added: str, text: str) -> DataFrame:
    """Add columns that ``make`` gives from a codec and the texts of a batch."""
    with open(path, encoding="utf-8") as file:
        stored = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(stored.value)
        for batch in batches:
            place = batch.schema.get_field_index(text)
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = make(codec, [t or "" for t in part.column(place).to_pylist()])
                kept = [(n, c) for n, c in zip(part.schema.names, part.columns) if n in kept_names]
                names, columns = zip(*kept, *found.items())
                yield pa.RecordBatch.from_arrays(list(columns), names=list(names))

    new = [part.split()[0] for part in added.split(", ")]
    kept_names = [c for c in docs.columns if c not in new]
    kept_schema = docs.select(*[f"`{c}`" for c in kept_names]).schema
    for field in docs.sparkSession.createDataFrame([], added).schema:
        kept_schema = kept_schema.add(field)
    return docs.mapInArrow(run, kept_schema)


def encode_texts(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """Add ``token_ids``, the ids of each text, and ``decoded``, the text that they decode to.

    Columns of these names are replaced.
    """

    def make(codec: Codec, texts: list[str]) -> dict[str, pa.Array]:
        ids = [codec.encode(t) for t in texts]
        ranges = np.concatenate([[0], np.cumsum([len(i) // 4 for i in ids])]).astype(np.int32)
        values = np.frombuffer(b"".join(ids), "<i4")
        return {"token_ids": pa.ListArray.from_arrays(pa.array(ranges), pa.array(values)),
                "decoded": pa.array([codec.decode(i) for i in ids], pa.string())}

    return _map(docs, path, make, "token_ids array<int>, decoded string", text)


def digest_encodings(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """Add the number of ids of each text and digests of the ids and of the decoded text."""

    def make(codec: Codec, texts: list[str]) -> dict[str, pa.Array]:
        ids = [codec.encode(t) for t in texts]
        return {"n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()),
                "ids_sha256": pa.array([hashlib.sha256(i).hexdigest() for i in ids], pa.string()),
                "decoded_sha256": pa.array([hashlib.sha256(codec.decode(i).encode()).hexdigest() for i in ids], pa.string())}

    return _map(docs, path, make, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", text)


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the ids and of the decoded text for every row of ``documents``."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return digest_encodings(docs, vocabulary_path()).drop("text")
