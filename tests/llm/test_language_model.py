"""Language-model scores against plain Python on made-up texts."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from pitchside.llm import language_model
from pitchside.llm.language_model import END, LEAST_SEEN, ORDER


def lowered_words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))


class PlainModel:
    """Counts of every context, and chances by recursion."""

    def __init__(self, texts: list[str]) -> None:
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, byte in self.symbols(text):
                for k in range(ORDER + 1):
                    self.followers[context[ORDER - k:]][byte] += 1
        self.known = {}

    @staticmethod
    def symbols(text: str):
        stream = bytes([END] * ORDER) + text.encode() + bytes([END])
        return [(stream[i - ORDER:i], stream[i]) for i in range(ORDER, len(stream))]

    def chance(self, context: bytes, byte: int) -> float:
        if (context, byte) not in self.known:
            seen = self.followers.get(context, {})
            total = sum(seen.values())
            shorter = (lambda b: self.chance(context[1:], b)) if context else (lambda b: 1 / 256)
            if total < LEAST_SEEN:
                value = shorter(byte)
            elif byte in seen:
                value = (seen[byte] - 0.5) / total
            else:
                value = len(seen) / (2 * total) * shorter(byte) / (1 - sum(map(shorter, seen)))
            self.known[context, byte] = value
        return self.known[context, byte]


@pytest.mark.parametrize("frequent", [5, 1_000_000])
def test_scores_equal_plain_python(spark, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", frequent)
    monkeypatch.setattr(language_model, "FREQUENT_CODES", frequent)
    random = np.random.default_rng(8)
    vocabulary = ["the", "The", "of", "é", "😀", *("".join(random.choice(list("abcde"), 4)) for _ in range(40))]
    texts = [None, "", " \n", "unseen words 123"] + [" ".join(random.choice(vocabulary, int(n))) for n in random.integers(1, 60, 80)]
    rows = list(enumerate(texts))
    training = [t or "" for i, t in rows if zlib.crc32(str(i).encode()) % 10]
    counts = Counter(w for t in training for w in lowered_words(t))
    total, kinds, model = sum(counts.values()) + len(training), len(counts) + 1, PlainModel(training)
    found = language_model.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)).collect()
    assert len(found) == len(rows)
    for r in found:
        text = texts[r.doc_id] or ""
        seen = [counts[w] for w in lowered_words(text)] + [len(training)]
        base = sum(math.log10((c + 0.1) / (total + 0.1 * (kinds + 1))) for c in seen)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(seen), sum(c > 0 for c in seen), total)
        assert r.base_score == pytest.approx(base, rel=1e-9)
        assert r.score == pytest.approx(sum(math.log10(model.chance(c, b)) for c, b in model.symbols(text)), rel=1e-6)
