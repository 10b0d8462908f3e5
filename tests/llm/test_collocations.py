"""Mined phrases against a plain count of every phrase in made-up texts."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from pitchside.llm import collocations

SCHEMA = "doc_id bigint, text string, lang string, phrase string, n string"


def plain_version(rows: list[tuple], least: int, reported: int) -> set[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, 6):
                counts[lang].update(" ".join(words[i:i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if " " in p and a >= least}
        inner = Counter()
        for phrase, a in candidates.items():
            words = phrase.split(" ")
            for k in range(2, len(words)):
                for i in range(len(words) - k + 1):
                    part = " ".join(words[i:i + k])
                    inner[part] = max(inner[part], a)
        scored = []
        for phrase, a in candidates.items():
            if inner[phrase] >= a:
                continue
            words, cuts = phrase.split(" "), []
            for k in range(1, len(words)):
                left, right = found[" ".join(words[:k])], found[" ".join(words[k:])]
                cuts.append((1000 * a * totals[lang] // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            scored.append((-score, -a, phrase.encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:reported], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return out


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    random = np.random.default_rng(3)
    vocabulary = ["The", "the", "of", "a", "new", "york", "city", "é", "😀", "don't", "x-y", "und"]
    joints = [" ", "  ", "\t", " ", " ", ". ", ", ", "\n", " ? "]
    texts = [None, "", " \n.,", "the", "new york city " * 400, "a b a b"]
    for _ in range(150):
        words = random.choice(vocabulary, int(random.integers(1, 120)))
        texts.append("".join(w + j for w, j in zip(words, random.choice(joints, len(words)))))
    made = [(i, t, [None, "en", "de", "und"][i % 4], "clash", "clash") for i, t in enumerate(texts)]
    return [*made, made[4], made[20]]


@pytest.mark.parametrize("least, reported", [(2, 2000), (10, 2000), (5, 7)])
def test_phrases_equal_a_plain_count(spark, rows, least, reported):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = [tuple(r) for r in collocations.mine_phrases(docs, least_count=least, reported=reported).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_version(rows, least, reported)


def test_crowded_maps_change_nothing(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, SCHEMA)
    whole = {tuple(r) for r in collocations.mine_phrases(docs, least_count=3).collect()}
    monkeypatch.setattr(collocations, "MAP_BITS", 64)
    assert {tuple(r) for r in collocations.mine_phrases(docs, least_count=3).collect()} == whole


def test_a_full_task_hands_on_its_counts(monkeypatch):
    monkeypatch.setattr(collocations, "HELD_PHRASES", 10)
    tables = [pa.table({"key": np.arange(i, i + 6), "n": np.ones(6, np.int64)}) for i in range(20)]
    summed = Counter()
    for batch in collocations._summed(iter(tables)):
        summed.update(dict(zip(*batch.to_pydict().values())))
    assert summed == Counter(k for t in tables for k in t["key"].to_pylist())


def test_empty_table(spark):
    assert collocations.mine_phrases(spark.createDataFrame([], SCHEMA)).count() == 0
