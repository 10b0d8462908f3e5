"""Quality rules applied as a short-circuit cascade.

Each rule rejects a document on one figure of its text.  The cost of every
rule and the share of documents it rejects are measured on a sample; the
rules then run in the order of rejections per second, so most bad documents
leave before the costly figures are computed.  The order changes the time a
run takes, never which documents stay.

Null texts count as empty.  Repeated rows and rows without an id are judged
like any other.  All other columns pass through untouched.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.sources.storage import materialize

SYMBOLS = "#*$%&|<>"
#: Words in a row that count as a repetition when a text has them twice.
REPEATED_RUN = 8
#: Documents, about, on which rules are timed.
SAMPLE_ROWS = 1000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def spaced(text: Column) -> Column:
    """The text with every white-space character as a plain space; null as empty."""
    for character in "\t\n\v\f\r":
        text = F.replace(text, F.lit(character), F.lit(" "))
    return F.coalesce(text, F.lit(""))


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(spaced(text), " "), "")


def repeated_words(words: Column, run: int = REPEATED_RUN) -> Column:
    """Number of words inside any run of ``run`` words (a power of two) that the text has twice or more.

    Hashes of one word are joined to those of two, four and so on.
    """

    def covered(places: Column) -> Column:
        step = F.transform(places, lambda p, i: F.least(F.lit(run), F.coalesce(F.get(places, i + 1) - p, F.lit(run))))
        return F.aggregate(step, F.lit(0).cast("bigint"), lambda total, x: total + x)

    def repeats(found: Column) -> Column:
        def twice(x: Column, i: Column) -> Column:
            return (F.get(found, i - 1)["hash"].eqNullSafe(x["hash"])
                    | F.get(found, i + 1)["hash"].eqNullSafe(x["hash"]))

        return F.array_sort(F.transform(F.filter(found, twice), lambda x: x["place"]))

    def count(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        return (F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("bigint"))
                .otherwise(let(let(placed, repeats), covered)))

    def joined(apart: int) -> Callable[[Column], Column]:
        return lambda hashes: F.zip_with(hashes, F.slice(hashes, F.lit(apart + 1), F.size(hashes) - apart),
                                         lambda a, b: F.xxhash64(a, b))

    runs = F.transform(words, lambda w: F.xxhash64(w))
    for doubling in range(run.bit_length() - 1):
        runs = let(runs, joined(1 << doubling))
    whole = F.slice(runs, F.lit(1), F.size(words) - (run - 1))
    return F.when(F.size(words) <= run, F.lit(0).cast("bigint")).otherwise(let(whole, count))


def figures(text: str = "text", words: str | Column = "_words") -> dict[str, Column]:
    """Figures of a text that rules judge; ``words`` is the column of its words."""
    t, w = F.coalesce(F.col(text), F.lit("")), F.col(words) if isinstance(words, str) else words
    lines = F.filter(F.split(t, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "n_words": F.size(w).cast("bigint"),
        "word_chars": F.length(F.replace(spaced(t), F.lit(" "), F.lit(""))).cast("bigint"),
        "n_symbols": F.length(F.regexp_replace(t, f"[^{SYMBOLS}]+", "")).cast("bigint"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint"),
        "n_repeat_words": repeated_words(w),
        "n_stutters": F.size(F.filter(w, lambda x, i: x.eqNullSafe(F.get(w, i - 1)))).cast("bigint"),
    }


@dataclass(frozen=True)
class Rule:
    """Rejects a document when ``rejects`` of its figures holds."""

    name: str
    rejects: Callable[[dict[str, Column]], Column]


BASE_RULES = (
    Rule("few words", lambda f: f["n_words"] < 20),
    Rule("repeated passages", lambda f: 100 * f["n_repeat_words"] > 30 * f["n_words"]),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda f: 100 * f["n_symbols"] > 20 * f["n_words"]),
    Rule("stuttered words", lambda f: 100 * f["n_stutters"] > 30 * f["n_words"]),
    Rule("overlong words", lambda f: f["word_chars"] > 25 * f["n_words"]),
    Rule("repeated lines", lambda f: 2 * f["n_dup_lines"] > f["n_words"]),
)


def by_rejections_per_cost(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text",
                           sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules``, those first that reject most documents a second on a sample."""
    rows = max(1, docs.count())
    sample = materialize(docs.select(F.col(text).alias("text")).sample(min(1.0, sample_rows / rows), 7))
    worded = sample.withColumn("_words", words_of(F.col("text")))
    worth = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = worded.agg(F.count_if(rule.rejects(figures()))).first()[0]
        worth[rule] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda rule: -worth[rule])


def first_rejection(rules: list[Rule], known: dict[str, Column]) -> Column:
    """Name of the first rule that rejects; null where none does.  Later rules aren't computed."""
    cases = F
    for rule in rules:
        cases = cases.when(rule.rejects(known), F.lit(rule.name))
    return cases.otherwise(F.lit(None).cast("string"))


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """The documents that no rule rejects, with their columns as they are.

    The words are bound inside the condition: a filter on a column of words
    would be pushed below it and split the text again for every word.
    """
    order = by_rejections_per_cost(docs, rules, text)
    return docs.where(let(words_of(F.col(text)), lambda words: first_rejection(order, figures(text, words)).isNull()))


def judge(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The figures of every document, whether the base rules reject it, and the verdict of all rules."""
    order = by_rejections_per_cost(docs, RULES, text)
    worded = docs.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text"),
                         words_of(F.col(text)).alias("_words"))
    found = worded.select("doc_id", *[c.alias(name) for name, c in figures().items()])
    known = {name: F.col(name) for name in figures()}
    base = [rule.rejects(known) for rule in BASE_RULES]
    return found.select("doc_id", *known, (base[0] | base[1]).alias("base_failed"),
                        first_rejection(order, known).isNull().alias("kept"))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality figures and verdict for every row of ``documents``."""
    return judge(spark.read.parquet(f"{root}/documents.parquet"))
