"""Prepare a corpus for training: filter, deduplicate, mix and encode its documents.

Every stage takes the documents that the stage before kept, written as
Parquet, and its decisions take effect in what it returns.  Tables that a stage
needed on its way are deleted when the next one begins.

Null and empty texts fail the quality rules, and so never reach later stages.
Of repeated texts one stays.  Columns that a stage doesn't know pass through.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm import byte_pairs, ngram_join, quality_rules, repeated_passages, source_mixing
from pitchside.sources.storage import drop_materialized, ensure_checkpoint_dir, tables_noted

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_left_over: list[str] = []


def after_the_last(stage: Stage) -> Stage:
    """The stage, deleting first what the one before left over: its documents have been written since."""

    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        drop_materialized(spark, _left_over)
        with tables_noted(_left_over):
            return stage(spark, docs, root)

    return run_stage


@after_the_last
def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality_rules.keep_good(docs)


@after_the_last
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return ngram_join.one_of_each(docs)


@after_the_last
def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages that they repeat from earlier ones."""
    return repeated_passages.without_repeats(docs).withColumn("n_chars", F.length("text").cast("bigint"))


@after_the_last
def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, in its order, which ``mix_slot`` and ``mix_place`` keep."""
    return source_mixing.scheduled_documents(docs)


@after_the_last
def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return byte_pairs.encode_texts(docs, byte_pairs.vocabulary_path()).drop("text")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
