"""Rearrange texts so that a model learns to fill in their middle.

A text is cut at two of its units, a unit being a run of the letters A to Z or
one other character.  The prefix, the suffix and the middle follow each other
behind markers, in one of two orders; some texts stay plain, as do all that
are empty or hold a marker.  Form and cuts depend on the row's id alone, so
reruns agree.

To find the cuts, a rolling hash splits the text into chunks where its content
says so.  Each distinct chunk is summed up once: its units, its characters and
whether it begins and ends with a letter.  Texts that share passages share the
chunks inside them, which a task remembers by their whole content.  The sums
of the chunks before a cut tell which chunk holds it, and only that one is
read again.

Null texts count as empty.  A row without an id is dealt with like one whose
id is the empty text.  Repeated rows are each transformed alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchside.llm.arrays import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20

#: Bytes that the rolling hash covers, and the bits that must be zero where a chunk ends: one place in 512.
WINDOW = 16
CUT_BITS = np.uint32(0x1FF << 7)
LEAST_CHUNK = 64
#: Bytes of chunks that a task remembers; when full it starts anew.
REMEMBERED_BYTES = 64 << 20

IS_LETTER = np.zeros(256, bool)
IS_LETTER[ord("A"):ord("Z") + 1] = IS_LETTER[ord("a"):ord("z") + 1] = True
GEARS = np.random.default_rng(11).integers(0, 1 << 32, 256, np.uint32)


def chunk_ends(data: np.ndarray, bounds: np.ndarray) -> list[list[int]]:
    """Where the chunks of each text end, as places in the joined bytes of all texts.

    A chunk never ends inside a character, and the bytes of one text never move a cut in another.
    """
    rolling = np.zeros(len(data), np.uint32)
    gears = GEARS[data]
    for back in range(min(WINDOW, len(data))):
        rolling[back:] += gears[:len(data) - back] << np.uint32(back)
    whole = np.ones(len(data) + 1, bool)
    whole[:-1] = data & 0xC0 != 0x80
    places = np.flatnonzero(((rolling & CUT_BITS) == 0) & whole[1:]) + 1
    of_text = np.searchsorted(places, bounds, "right")
    out = []
    for text in range(len(bounds) - 1):
        last, end, ends = int(bounds[text]), int(bounds[text + 1]), []
        for place in places[of_text[text]:of_text[text + 1]].tolist():
            if place - last >= LEAST_CHUNK and place < end:
                ends.append(place)
                last = place
        if end > bounds[text]:
            ends.append(end)
        out.append(ends)
    return out


def unit_starts(chunk: bytes) -> np.ndarray:
    """Marks the bytes of ``chunk`` at which a unit begins, the first one as if nothing came before it."""
    data = np.frombuffer(chunk, np.uint8)
    letter = IS_LETTER[data]
    starts = data & 0xC0 != 0x80
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return starts


class UnitCounter:
    """Finds units in texts from the summaries of their chunks."""

    def __init__(self) -> None:
        self.summaries: dict[bytes, tuple[int, bool, bool]] = {}
        self.held = 0

    def summary(self, chunk: bytes) -> tuple[int, bool, bool]:
        """Number of units, and whether the first and the last byte are letters."""
        if (found := self.summaries.get(chunk)) is None:
            if self.held > REMEMBERED_BYTES:
                self.summaries.clear()
                self.held = 0
            found = int(np.count_nonzero(unit_starts(chunk))), bool(IS_LETTER[chunk[0]]), bool(IS_LETTER[chunk[-1]])
            self.summaries[chunk] = found
            self.held += len(chunk)
        return found

    def units_before(self, chunks: list[bytes]) -> tuple[list[int], list[bool]]:
        """Units that begin before each chunk, with the total last, and which chunks begin inside a unit."""
        before, inside, letter_before = [0], [], False
        for chunk in chunks:
            units, first, last = self.summary(chunk)
            inside.append(letter_before and first)
            before.append(before[-1] + units - inside[-1])
            letter_before = last
        return before, inside


def place_of_unit(unit: int, chunks: list[bytes], before: list[int], inside: list[bool]) -> int:
    """Bytes of the text that lie before its unit of this number, counted from 0."""
    if unit >= before[-1]:
        return sum(map(len, chunks))
    at = int(np.searchsorted(before, unit, "right")) - 1
    starts = np.flatnonzero(unit_starts(chunks[at]))
    return sum(map(len, chunks[:at])) + int(starts[unit - before[at] + inside[at]])


def _draws(seed: int, key: object) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    return [int(digest[at:at + 8], 16) for at in range(0, 32, 8)]


def _characters(text: bytes) -> int:
    return int(np.count_nonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80))


def rearrange_texts(docs: DataFrame, id_column: str = "doc_id", text: str = "text", seed: int = 1) -> DataFrame:
    """Add the rearranged text of every row as ``rearranged``, and how it came about.

    ``n_units`` counts the units of the text and ``form`` is plain, psm
    (prefix, suffix, middle) or spm (suffix, prefix, middle).  ``prefix_chars``
    and ``middle_chars`` are the lengths of these parts, null for plain texts.
    Columns of these names are replaced, all others stay.
    """
    added = "n_units bigint, form string, prefix_chars bigint, middle_chars bigint, rearranged string"
    names = [part.split()[0] for part in added.split(", ")]
    kept = [c for c in docs.columns if c not in names or c in (id_column, text)]
    docs = docs.select(*[f"`{c}`" for c in kept])
    schema = StructType([*docs.schema, *docs.sparkSession.createDataFrame([], added).schema])
    markers = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def rearrange(counter: UnitCounter, key: object, whole: bytes, chunks: list[bytes]) -> tuple:
        before, inside = counter.units_before(chunks)
        first, second, plain, order = _draws(seed, key)
        units = before[-1]
        if not whole or plain % 100 >= 100 - PLAIN_PERCENT or any(m in whole for m in markers):
            return units, "plain", None, None, whole
        cuts = sorted((first % (units + 1), second % (units + 1)))
        start, end = (place_of_unit(cut, chunks, before, inside) for cut in cuts)
        prefix, middle, suffix = whole[:start], whole[start:end], whole[end:]
        p, s, m = markers
        form = "spm" if order % 100 < SUFFIX_FIRST_PERCENT else "psm"
        parts = (s, suffix, p, prefix) if form == "spm" else (p, prefix, s, suffix)
        return units, form, _characters(prefix), _characters(middle), b"".join((*parts, m, middle))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = UnitCounter()
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        for batch in batches:
            for part, data, bounds in slices(batch, text):
                joined, rows = data.tobytes(), []
                keys = part.column(part.schema.get_field_index(id_column)).to_pylist()
                for number, (key, ends) in enumerate(zip(keys, chunk_ends(data, bounds))):
                    start = int(bounds[number])
                    chunks = [joined[a:b] for a, b in zip([start, *ends], ends)]
                    rows.append(rearrange(counter, key, joined[start:int(bounds[number + 1])], chunks))
                columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], names=[*part.schema.names, *names])

    return docs.mapInArrow(run, schema)


def restored(rearranged: Column, form: Column) -> Column:
    """The text that :func:`rearrange_texts` gave this form."""
    parts = F.split(rearranged, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(rearranged))


def rearrange_documents(spark: SparkSession, root: str) -> DataFrame:
    """Form, cuts and digests of every row of ``documents``, with the digest of the text restored from the output."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return rearrange_texts(docs).select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("rearranged", 256).alias("output_sha256"),
        F.sha2(restored(F.col("rearranged"), F.col("form")), 256).alias("restored_sha256"))
