"""Where jobs keep state: stored models, dictionaries, metrics, stream sinks.

The root is the Spark conf ``spark.pitchside.store`` when set, else a
``pitchside`` folder inside the session's checkpoint directory (the shared
folder the cluster names in ``spark.checkpoint.dir``).  The latter is new for
every session, so models that should outlast a session need the former.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Tables that materialize wrote in this process.
_materialized: list[str] = []


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint directory, if one is configured."""
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:
        found = None
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory; a local session gets its own.

    A cluster must name a shared folder in ``spark.checkpoint.dir``; only a
    ``local`` master (one machine) may fall back to a fresh private folder.
    """
    found = checkpoint_dir(spark)
    if found:
        return found
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="pitchside-checkpoints-")
    spark.sparkContext.setCheckpointDir(folder)
    return checkpoint_dir(spark) or folder


def storage_root(spark: SparkSession) -> str:
    explicit = spark.conf.get("spark.pitchside.store", None)
    if explicit:
        return explicit.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/") + "/pitchside"


def dataset_store(spark: SparkSession, data_root: str) -> str:
    """Storage folder for state derived from one input folder."""
    tag = hashlib.sha1(data_root.rstrip("/").encode()).hexdigest()[:12]
    return f"{storage_root(spark)}/{tag}"


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Inside, Spark deletes the shuffle files of each query as soon as the query is done."""
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    The rows are written to the checkpoint directory as a Parquet table and
    read back: the plan runs once, a lost executor never forces the upstream
    plan to be recomputed, and later readers get column pruning, filter
    pushdown and true size statistics (which let adaptive execution choose
    broadcasts safely).  :func:`drop_materialized` removes the tables.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/pitchside-tables/{uuid.uuid4().hex}"
    with shuffles_dropped(spark):
        df.write.parquet(path)
    _materialized.append(path)
    return spark.read.parquet(path)


@contextmanager
def tables_noted(tables: list[str]) -> Iterator[None]:
    """Inside, :func:`materialize` notes its tables in ``tables``, so that they can be dropped apart from others."""
    start = len(_materialized)
    try:
        yield
    finally:
        tables += _materialized[start:]
        del _materialized[start:]


def drop_materialized(spark: SparkSession, tables: list[str] | None = None) -> None:
    """Delete the tables that :func:`materialize` wrote in this process, or those noted in ``tables``.

    Call it when the results built on them have been written or read.
    """
    tables = _materialized if tables is None else tables
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    while tables:
        path = jvm.org.apache.hadoop.fs.Path(tables.pop())
        path.getFileSystem(conf).delete(path, True)
