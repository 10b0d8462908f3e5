"""Stored tables that are replaced together.

Every write goes to a folder of its own.  A small pointer file names the folder
that counts for each table, and the newest pointer holds.  It is written last,
so readers see all tables of a run or none, and a run that fails leaves the
tables before it as they were.  Folders of earlier runs stay where they are:
whoever still reads them can finish.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pitchside.sources.sinks import table_exists, write_csv, write_table


class MatchStore:
    """The stored tables under one folder, which the cluster shares."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._pointers = self._path(f"{self.folder}/pointers")
        self._files = self._pointers.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, *parts: object):
        return self._jvm.org.apache.hadoop.fs.Path(*parts)

    def _latest(self) -> int:
        if not self._files.exists(self._pointers):
            return 0
        names = [status.getPath().getName() for status in self._files.listStatus(self._pointers)]
        return max((int(name) for name in names if name.isdigit()), default=0)

    def entries(self) -> dict[str, dict]:
        """Where each table, its schema and its export lie."""
        latest = self._latest()
        if not latest:
            return {}
        stream = self._files.open(self._path(self._pointers, str(latest)))
        try:
            return json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def publish(self, written: dict[str, dict]) -> None:
        """Let these tables count from now on; all others stay."""
        while True:
            latest = self._latest()
            draft = self._path(self._pointers, f"draft-{uuid.uuid4().hex}")
            stream = self._files.create(draft, False)
            stream.write(json.dumps(self.entries() | written).encode())
            stream.close()
            following = self._path(self._pointers, str(latest + 1))
            if not self._files.exists(following) and self._files.rename(draft, following):
                return

    def write(self, name: str, table: DataFrame, partition_by: list[str] | None = None, export: bool = False) -> dict:
        """Write a table, and a CSV export if wanted, without letting it count yet."""
        run = uuid.uuid4().hex
        entry = {"path": f"{self.folder}/tables/{name}/{run}", "schema": table.schema.json()}
        write_table(table, entry["path"], partition_by=partition_by)
        if export:
            entry["export"] = f"{self.folder}/exports/{name}/{run}"
            write_csv(self._read(entry), entry["export"])
        return entry

    def replace(self, name: str, table: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write one table, let it count and read it back."""
        entry = self.write(name, table, partition_by)
        self.publish({name: entry})
        return self._read(entry)

    def _read(self, entry: dict) -> DataFrame:
        schema = StructType.fromJson(json.loads(entry["schema"]))
        if "export" in entry and not table_exists(self.spark, entry["path"]):
            return self.spark.read.schema(schema).option("header", True).option("escape", '"').csv(entry["export"])
        return self.spark.read.schema(schema).parquet(entry["path"]).select(*schema.names)

    def read(self, name: str) -> DataFrame:
        """A stored table, or its CSV export where the table itself is gone."""
        return self._read(self.entries()[name])

    def has(self, names: Iterable[str]) -> bool:
        return set(names) <= set(self.entries())

    def query(self, statement: str, parameters: dict[str, object] | None = None) -> DataFrame:
        """Rows of one SQL statement over the stored tables by name.

        Parameters (``:name`` in the statement) are bound as values and never
        become part of it.  The tables are views of a session apart, so they
        hide no view of the caller.
        """
        session = self.spark.newSession()
        reader = MatchStore(session, self.folder)
        for name, entry in self.entries().items():
            reader._read(entry).createOrReplaceTempView(name)
        return session.sql(statement, args=parameters or {})
