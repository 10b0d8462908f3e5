"""Whole Arrow batches of texts as numpy arrays: words, hashes, shingles.

The functions work on the joined UTF-8 bytes of many texts at once, so the
cost per text stays small.  A word is a run of bytes other than space and
the control characters tab to carriage return.  Hashes are 64 bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked on at once; a longer text comes alone.
SLICE_BYTES = 1 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of ``batch`` with the bytes of their texts and each text's bounds.

    Null texts count as empty.  Bounds has one entry more than there are rows.
    """
    texts = pc.fill_null(batch.column(batch.schema.get_field_index(column)).cast(pa.large_string()), "")
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most, "right")) - 1)
        yield batch.slice(at, end - at), data[bounds[at]:bounds[end]], bounds[at:end + 1] - bounds[at]
        at = end


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the range of its words."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    space = IS_SPACE[data]
    before, after = np.empty_like(space), np.empty_like(space)
    before[0], before[1:] = True, space[:-1]
    after[-1], after[:-1] = True, space[1:]
    before[bounds[:-1][bounds[:-1] < len(data)]] = True
    after[bounds[1:][bounds[1:] > 0] - 1] = True
    starts = np.flatnonzero(before & ~space)
    ends = np.flatnonzero(after & ~space) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def _power(name: str, factor: int, size: int) -> np.ndarray:
    if len(_powers[name]) < size:
        run = np.full(max(size, SLICE_BYTES + 1), factor, np.uint64)
        run[0] = 1
        _powers[name] = np.cumprod(run, dtype=np.uint64)
    return _powers[name][:size]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit number (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of every byte span, from one running polynomial over all bytes."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power("up", _BASE, len(data)), out=total[1:])
    return mixed((total[ends] - total[starts]) * _power("down", _INVERSE, len(data) + 1)[starts])


def shingle_hashes(words: np.ndarray, of_text: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``k`` words in a row, and for each text the range of its shingles.

    A text of fewer words has one shingle of all of them; one without words has none.
    """
    counts = np.diff(of_text)
    own = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    ranges = np.concatenate([[0], np.cumsum(own)])
    first = np.repeat(of_text[:-1] - ranges[:-1], own) + np.arange(ranges[-1])
    end = np.repeat(of_text[1:], own)
    out = np.zeros(len(first), np.uint64)
    for j in range(k):
        out *= np.uint64(_BASE)
        inside = first + j < end
        if inside.all():
            out += words[first + j]
        else:
            out[inside] += words[first[inside] + j]
    return mixed(out), ranges


def signed(x: np.ndarray) -> np.ndarray:
    """Unsigned hashes as the signed integers that Spark's long columns hold."""
    return np.ascontiguousarray(x).view(np.int64)


def nested(values: np.ndarray, ranges: np.ndarray) -> pa.Array:
    """One list for each text from joined values and the ranges of the texts."""
    return pa.ListArray.from_arrays(pa.array(ranges.astype(np.int32)), pa.array(values))


def padded(data: np.ndarray, bounds: np.ndarray, pad: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The bytes with ``width`` pads before each text and after the last, and where each text starts."""
    texts = len(bounds) - 1
    out = np.full(len(data) + width * (texts + 1), pad, np.uint8)
    starts = bounds[:-1] + width * np.arange(1, texts + 1)
    out[np.arange(len(data)) + np.repeat(width * np.arange(1, texts + 1), np.diff(bounds))] = data
    return out, starts
