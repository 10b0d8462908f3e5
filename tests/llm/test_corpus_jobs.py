"""Corpus jobs on small made-up rows, against plain Python versions."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitchside.llm import (byte_pairs, fingerprints, language_model, licenses, ngram_join, quality_rules,
                           repeated_passages, sharding, source_mixing, toxicity)

SCHEMA = "doc_id bigint, text string, source string, score double, size string"


def prose(seed: int, words: int) -> list[str]:
    random = np.random.default_rng(seed)
    return ["".join(random.choice(list("abcdefgh"), 5)) for _ in range(words)]


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up rows: nulls, empty, short, long, equal and nearly equal texts, and a repeated row."""
    base, shared = prose(1, 80), prose(2, 60)
    near = [*base[:-1], "changed"]
    rows = [None, "", " \n\t", "One", "two Words", " ".join(base), " ".join(base), " ".join(near).upper(),
            " ".join(prose(3, 40) + shared + prose(4, 40)), " ".join(prose(5, 40) + shared + prose(6, 40)),
            " ".join(prose(7, 5000)), "é <|endoftext|> ΑΣ don't 😀", " ".join(["again"] * 40), "x " * 30 + "\n" + "x " * 30]
    out = [(i, t, f"s{i % 3}" if i % 5 else None, 0.5, "clash") for i, t in enumerate(rows)]
    return [*out, out[5], (None, "no id here", "s1", None, None)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_figures(docs, texts, empty):
    found = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    assert quality_rules.judge(empty).count() == 0
    for doc_id, text, *_ in texts:
        w, covered = words(text), set()
        runs = [tuple(w[i:i + 8]) for i in range(len(w) - 7)]
        for i, run in enumerate(runs):
            if runs.count(run) > 1 if len(runs) < 500 else False:
                covered |= set(range(i, i + 8))
        row = found[doc_id]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
        assert row.base_failed == (len(w) < 20 or 100 * len(covered) > 30 * len(w))
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if r.kept}


def groups_by_all_pairs(texts: dict) -> tuple[dict, dict]:
    """Three-word sets of the texts, and the smallest id that each text is linked with."""
    sets = {}
    for doc_id, text in texts.items():
        w = words((text or "").lower())
        sets[doc_id] = {tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set()
    component = {i: i for i in sets if i is not None}
    for a, b in combinations(sorted(component), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = {k: low if v == high else v for k, v in component.items()}
    return sets, component


def test_near_duplicates_match_all_pairs(docs, texts, empty):
    sets, component = groups_by_all_pairs({row[0]: row[1] for row in texts})
    found = ngram_join.near_duplicates(docs, 3, 90).collect()
    assert len(found) == len(texts)
    assert all((r.n_shingles, r.component_id) == (len(sets[r.doc_id]), component.get(r.doc_id)) for r in found)
    assert ngram_join.near_duplicates(empty, 3, 90).count() == 0


def test_chains_of_near_duplicates_match_all_pairs(spark):
    """Windows over one text: neighbours are linked, and some gaps just miss the threshold."""
    source, starts = prose(8, 400), [i for i in range(0, 300, 2) if i % 60 < 54]
    texts = {i: " ".join(source[at:at + 80]) for i, at in enumerate(np.random.default_rng(8).permutation(starts))}
    _, component = groups_by_all_pairs(texts)
    assert 1 < len(set(component.values())) < len(texts)
    found = ngram_join.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string"), 3, 90)
    assert {r.doc_id: r.component_id for r in found.collect()} == component


def test_tree_finds_every_allowed_pair():
    random = np.random.default_rng(3)
    points = random.integers(0, 4, (150, ngram_join.GROUPS))
    points[75:] = points[:75] + (random.random((75, ngram_join.GROUPS)) < 0.05)
    sizes, component = points.sum(1), np.arange(150)
    want = {(a, b) for a, b in combinations(range(150), 2)
            if np.minimum(points[a], points[b]).sum() * 180 >= 80 * (sizes[a] + sizes[b])}
    found = {tuple(sorted(p)) for a, b in ngram_join.allowed_pairs(points, sizes, component, 80) for p in zip(a.tolist(), b.tolist())}
    assert found == want


def test_repeated_passage_leaves_later_document(docs, texts, empty):
    found = repeated_passages.repeated_passages(docs).collect()
    assert {r.doc_id for r in found} >= {6, 9} and not {r.doc_id for r in found} & {3, 4, 5, 8, 10}
    cleaned = {r.doc_id: r.text for r in repeated_passages.without_repeats(docs).collect()}
    shared = prose(2, 60)
    assert " ".join(shared) in cleaned[8] and " ".join(shared[20:40]) not in cleaned[9]
    assert all(w in cleaned[9] for w in prose(5, 40)[:30] + prose(6, 40)[10:])
    assert repeated_passages.without_repeats(empty).count() == 0


def test_mix_meets_targets(docs, texts, empty):
    found = source_mixing.taken_words(docs).collect()
    assert len(found) == len(texts) and all(r.taken <= 2 * r["size"] for r in found)
    assert abs(sum(r.taken for r in found) - 1.5 * sum(r["size"] for r in found)) <= 4
    assert source_mixing.targets({"a": 10, "b": 100, None: 100}) == {"a": 20.0, "b": 295 / 3, None: 590 / 3}
    assert source_mixing.mixed_documents(docs).columns == docs.columns
    assert source_mixing.taken_words(empty).count() == 0


def test_mix_follows_its_schedule(spark):
    rows = [(i, " ".join(prose(i, 300)), "abc"[i % 3]) for i in range(180)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    pieces = sorted((p.slot, p.place, p.words, rows[r.doc_id][2]) for r in source_mixing.taken_words(docs).collect() for p in r.pieces)
    slots = {}
    for slot, place, taken, source in pieces:
        filled, _ = slots.get(slot, (0, source))
        assert place == filled and slots.get(slot, (0, source))[1] == source
        slots[slot] = (filled + taken, source)
    order = "".join(source for _, source in slots.values())
    assert set(order) == set("abc") and not re.search(r"(.)\1\1", order)
    mixed = [r.source for r in source_mixing.mixed_documents(docs).collect()]
    for part in (mixed[:len(mixed) // 2], mixed[len(mixed) // 2:]):
        assert all(abs(part.count(s) / len(part) - mixed.count(s) / len(mixed)) < 0.1 for s in "abc")
    assert "".join(s for i, s in enumerate(mixed) if not i or mixed[i - 1] != s) == re.sub(r"(.)\1+", r"\1", order)


def test_shards_are_even_and_keep_equal_texts(docs, texts, empty):
    found = sharding.shard_documents(docs, 4).collect()
    counts = [sorted(r.slot for r in found if r.shard == s) for s in range(4)]
    assert all(slots == list(range(len(slots))) for slots in counts) and len(found) == len(texts)
    assert max(map(len, counts)) - min(map(len, counts)) <= 1
    assert len({r.shard for r in found if r.doc_id in (5, 6)}) == 1
    assert sharding.shard_documents(empty, 4).count() == 0


def test_shards_cut_only_groups_larger_than_a_shard(spark):
    """A third of all rows share a text, and most others are in small groups."""
    texts = ["common"] * 240 + [f"triple {i}" for i in range(100)] * 3 + [f"single {i}" for i in range(180)]
    found = sharding.shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), 24).collect()
    shards = {}
    for r in found:
        shards.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert len(found) == len(texts) and len(shards.pop("common")) == 8
    assert all(len(s) == 1 for s in shards.values())


def test_encoding_equals_the_tokenizers_library(docs, texts, empty):
    path = byte_pairs.vocabulary_path(os.environ["TOKENIZER_DIR"])
    library = Tokenizer.from_file(path)
    found = byte_pairs.encode_texts(docs, path)
    assert byte_pairs.encode_texts(empty, path).count() == 0
    for row in found.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == ids and row.decoded == library.decode(ids, skip_special_tokens=False)


def test_fingerprints_follow_the_next_document(docs, texts, empty):
    found = {r.doc_id: r for r in fingerprints.fingerprint_edits(docs).collect()}
    first, second = texts[10][1], texts[11][1]
    half = len(first) // 2
    edited = first[:len(first) - half] + second[:half]
    assert found[10].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert found[5].fingerprint == found[6].fingerprint and found[5].near_next == 1.0
    assert fingerprints.fingerprint_edits(empty).count() == 0


def test_fingerprints_merge_and_estimate():
    hashes = np.unique(np.random.default_rng(1).integers(0, 2 ** 64 - 1, 9000, np.uint64))
    random = np.random.default_rng(2).permutation(hashes)
    one, two = (np.sort(x)[:fingerprints.SIZE] for x in (random[:6000], random[3000:]))
    whole = fingerprints.merged(one, two)
    assert (whole == hashes[:fingerprints.SIZE]).all() and (fingerprints.read(fingerprints.written(one)) == one).all()
    assert abs(fingerprints.resemblance(one, two) - 1 / 3) < 0.15
    assert abs(fingerprints.containment(one, two) - 1 / 2) < 0.2
    assert abs(fingerprints.distinct_shingles(whole) / 9000 - 1) < 0.3


def test_language_model_is_a_distribution(docs, texts, empty):
    found = language_model.score_texts(docs).collect()
    assert len(found) == len(texts) and all(r.score < 0 and r.base_score <= 0 for r in found)
    assert language_model.score_texts(empty).count() == 0
    counts = language_model.corpus_counts(docs).where("kind = 1").select("key", "n")
    every = counts.selectExpr("shiftright(key, 8) AS context").distinct().selectExpr("explode(sequence(context * 256, context * 256 + 255)) AS key", "0L AS n")
    chances = language_model.byte_chances(counts.union(every))
    sums = chances.groupBy(F.shiftright("key", 8)).agg(F.sum(F.pow(F.lit(10.0), "value")).alias("sum")).toPandas()["sum"]
    assert len(sums) > 1000 and np.allclose(sums, 1, atol=1e-3)


def test_language_model_learns_from_rare_contexts(spark):
    """A made-up word, three times in 120,000 bytes of training text."""
    ids = [i for i in range(100, 200) if zlib.crc32(str(i).encode()) % 10]
    held = next(i for i in range(100) if not zlib.crc32(str(i).encode()) % 10)
    rare = "QWERTYUIOPASDFGHJKLZ"
    rows = [(i, rare if n < 3 else " ".join(prose(i, 250))) for n, i in enumerate(ids)]
    found = language_model.score_texts(spark.createDataFrame([*rows, (held, rare)], "doc_id bigint, text string"))
    assert found.where("held_out").first().score > -12


def test_toxicity_finds_unseen_forms(spark, docs, texts, empty):
    """The insults are made up for the test."""
    insults = ["grumblefoot", "grumblefeet", "grumblefooted"]
    lexicon, random = prose(77, 300), np.random.default_rng(5)
    clean = [" ".join(random.choice(lexicon, 30)) for i in range(200)]
    toxic = [" ".join([*random.choice(lexicon, 15), insults[i % 3], *random.choice(lexicon, 15)]) for i in range(100)]
    ids = [i for i in range(1000) if zlib.crc32(str(i).encode()) % 3 != 1][:300]
    known = spark.createDataFrame([*zip(ids, clean + toxic), (5000, None), (ids[0], clean[0])], "doc_id bigint, text string")
    labels = spark.createDataFrame([*zip(ids, [0] * 200 + [1] * 100), (5000, 0), (None, 1), (7000, None)], "doc_id bigint, toxic int")
    model = toxicity.fit(known, labels)
    raw = [" ".join([*lexicon[:20], "grumblefoots"]).encode(), " ".join(lexicon[30:60]).encode(), b""]
    scores = model.scores(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
    assert scores[0] > 0.7 > 0.3 > scores[1] and scores[2] < 0.3
    assert toxicity.score_texts(docs, model).count() == len(texts) and toxicity.score_texts(empty, model).count() == 0
    only_toxic = toxicity.fit(known, labels.where("toxic = 1")).scores(np.frombuffer(b"word", np.uint8), np.array([0, 4]))
    assert only_toxic[0] > 0.99 and toxicity.fit(known, labels.limit(0)).scores(np.zeros(0, np.uint8), np.array([0, 0]))[0] < 0.01


def test_toxicity_is_not_trained_on_the_driver(spark, monkeypatch):
    """The insult is made up for the test."""
    ids = [i for i in range(100) if zlib.crc32(str(i).encode()) % 3 != 1]
    known = spark.createDataFrame([(i, "kind words" if i % 2 else "kind grumblefoot") for i in ids], "doc_id bigint, text string")
    labels = known.select("doc_id", (F.col("doc_id") % 2 == 0).cast("int").alias("toxic"))

    def train(*_):
        raise MemoryError("trained on the driver")

    monkeypatch.setattr(toxicity, "train", train)
    scores = toxicity.fit(known, labels).scores(np.frombuffer(b"grumblefootkind", np.uint8), np.array([0, 11, 15]))
    assert scores[0] > 0.7 > scores[1]


def test_licence_families(spark, docs, texts):
    rows = [(100 + i, " ".join(prose(300 + i, 12)), "s", None, None) for i in range(40)]
    rows += [(1, "some text\nReleased under the MIT License.", "s", None, None),
             (2, "Licensed under the Apache License, Version 2.0.", "s", None, None), (3, "a licence to sing badly", "s", None, None)]
    found = {r.doc_id: r.licenses for r in licenses.find_notices(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1] == ["MIT"] and found[2] == ["Apache-2.0"] and found[3] == [] and found[100] == []
