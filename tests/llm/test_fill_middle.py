"""Rearranged texts against a plain version on made-up rows."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from pitchside.llm import fill_middle

SCHEMA = "doc_id bigint, text string, form string, note string"


def plain_version(doc_id: int, text: str) -> tuple:
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def made_up_texts() -> list[str | None]:
    random = np.random.default_rng(5)
    shared = "".join(random.choice(list("abc DE,é\n"), 3000))
    texts = [None, "", "a", "é", "<S>", "a <P> b", "<", "<S", "S>", "aaaa" * 500, "😀é" * 900, "ab " * 700, shared, "x" + shared,
             "".join(random.choice(list("ab 😀"), 400_000)), "word" * 300_000]
    return texts + ["".join(random.choice(list("abcXYZ .,<>éß😀\t"), int(n))) for n in random.integers(1, 1500, 150)]


def test_rearranged_texts_equal_a_plain_version(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "clash", "kept") for i, t in enumerate(texts)], SCHEMA)
    docs = docs.unionByName(docs.where("doc_id = 12"))
    out = fill_middle.rearrange_texts(docs).withColumn("back", fill_middle.restored(F.col("rearranged"), F.col("form")))
    rows = out.collect()
    assert len(rows) == len(texts) + 1 and out.columns.count("form") == 1
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        expected = plain_version(r.doc_id, texts[r.doc_id] or "")
        assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.rearranged) == expected
        assert r.back == (texts[r.doc_id] or "") and r.note == "kept"


def test_rows_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "no id", None, None)], SCHEMA)
    assert fill_middle.rearrange_texts(docs).count() == 1
    assert fill_middle.rearrange_texts(docs.where("false")).count() == 0


def test_chunks_do_not_depend_on_neighbours():
    texts = [t.encode() for t in made_up_texts() if t][:30]
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    joined = np.frombuffer(b"".join(texts), np.uint8)
    for text, ends, start in zip(texts, fill_middle.chunk_ends(joined, bounds), bounds):
        alone = fill_middle.chunk_ends(np.frombuffer(text, np.uint8), np.array([0, len(text)]))[0]
        assert [e - start for e in ends] == alone
