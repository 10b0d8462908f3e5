"""The corpus pipeline and its stages in sequence, on small made-up tables."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from pitchside.llm import ngram_join, repeated_passages

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string"


def prose(seed: int, words: int) -> str:
    random = np.random.default_rng(seed)
    return " ".join("".join(random.choice(list("abcdefgh"), 5)) for _ in range(words))


def written(spark, folder, texts: list[tuple]) -> str:
    rows = [(i, t, "en", "web" if n % 2 else None, len(t or ""), "clash") for n, (i, t) in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Ids that several texts share or lack, copies, a near copy and a passage that repeats."""
    base, passage = prose(1, 120), prose(2, 80)
    return [(0, base), (1, base + " changed"), (1, prose(3, 90)), (2, base), (2, base), (None, prose(4, 90)), (None, prose(4, 90)),
            (None, base), (3, f"{prose(5, 60)} {passage}"), (4, f"{prose(6, 60)} {passage} {prose(7, 60)}"), (5, None), (6, ""), (7, "short")]


def test_near_duplicates_go_by_row(spark, tmp_path, texts):
    docs = spark.read.parquet(f"{written(spark, tmp_path, texts)}/documents.parquet")
    kept = ngram_join.one_of_each(docs)
    assert kept.columns == docs.columns
    found = sorted((r.doc_id is None, r.doc_id or 0, r.text or "") for r in kept.collect())
    assert found == sorted((i is None, i or 0, t or "") for i, t in [texts[0], texts[2], texts[5], *texts[8:]])


def test_all_stages_in_sequence(spark, tmp_path, texts):
    found = corpus_pipeline.run(spark, written(spark, tmp_path, texts)).collect()
    decoded = [(r.doc_id, r.decoded) for r in found]
    assert {i for i, _ in decoded} <= {0, 1, 3, 4, None} and {i for i, _ in decoded} >= {0, 1, 3, 4}
    assert not any("changed" in t for _, t in decoded)
    # this vocabulary marks the end of a word, and decoding puts a space between tokens
    words = {i: {w for n, t in decoded if n == i for w in t.replace(" ", "").replace("</w>", " ").split()} for i in (3, 4)}
    middle = set(prose(2, 80).split()[20:60])
    assert middle <= words[3] and len(middle & words[4]) <= 2
    assert set(prose(6, 40).split()) | set(prose(7, 60).split()[20:]) <= words[4]


def test_empty_table(spark, tmp_path):
    assert corpus_pipeline.run(spark, written(spark, tmp_path, [])).count() == 0


def test_passages_do_not_depend_on_partitions(spark):
    shared = [prose(100 + i, 40) for i in range(20)]
    rows = [(i, f"{prose(200 + i, 15 + i % 7)} {shared[i % 20]} {prose(300 + i, 10)}") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    one, many = (sorted(map(str, repeated_passages.repeated_passages(docs.repartition(n)).drop("text_hash").collect())) for n in (1, 50))
    assert one == many and len(one) >= 70
