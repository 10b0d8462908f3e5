"""Load the raw landed tables of a data folder.

Each raw table is one Parquet dataset ``<root>/<name>.parquet``.  Readers
only declare the scan; Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "season_rows", "referee_log", "pressing_payloads", "scorer_rows", "assist_rows",
    "roster_rows", "roster_edits", "fixture_requests", "team_aliases",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily scan one raw table of ``root``."""
    return spark.read.parquet(table_path(root, name))


class Landed:
    """Lazy handles on the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
