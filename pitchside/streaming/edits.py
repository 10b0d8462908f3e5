"""Apply squad injury edits as they arrive, as a stream.

Edits land as Parquet files in a landing folder.  A streaming aggregation
keeps, per (club, player), the edit with the greatest (edited_at, edit_id);
``max_by`` is associative and idempotent, so late edits and resubmissions
give the same winner whatever the micro-batch boundaries.  Each micro-batch
hands the changed winners to ``foreachBatch``, which applies them to the
previous squad-table version (update only: unknown players match nothing)
and writes the next squad and squad-health versions.  A replayed epoch
rewrites its own versions, so no edit is applied twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitchside.functions.names import nfc
from pitchside.operators.squads import DEFAULT_AS_OF, apply_edits, squad_health
from pitchside.streaming.versions import latest_version, read_latest, version_path

EDIT_SCHEMA = ("edit_id bigint, edited_at timestamp_ntz, Team string, Player string, Injuries int, "
               "Day_Injured string, Missed_Games int, Expected_Return string")
EDITED_FIELDS = ["injuries", "day_injured", "missed_games", "expected_return"]


def winning_edits(edits: DataFrame) -> DataFrame:
    """Streaming (or batch) aggregation: the latest edit per (NFC club, player)."""
    return (edits.withColumn("team", nfc(F.col("Team")))
            .groupBy("team", F.col("Player").alias("player"))
            .agg(F.max_by(F.struct("Injuries", "Day_Injured", "Missed_Games", "Expected_Return"),
                          F.struct("edited_at", "edit_id")).alias("_edit")))


def apply_batch(base_path: str, squad_path: str, health_path: str, as_of: dt.date | str):
    """foreachBatch handler: next squad version from the changed winners, then health."""
    def handle(changed: DataFrame, epoch_id: int) -> None:
        spark = changed.sparkSession
        previous = latest_version(spark, squad_path, below=epoch_id)
        players = (spark.read.parquet(base_path).withColumn("edited", F.lit(False)) if previous is None
                   else spark.read.parquet(version_path(squad_path, previous)))
        updated = apply_edits(players.withColumnRenamed("edited", "_was_edited"), changed)
        updated = (updated.withColumn("edited", F.col("edited") | F.col("_was_edited"))
                   .drop("_was_edited"))
        updated.write.mode("overwrite").parquet(version_path(squad_path, epoch_id))
        stored = spark.read.parquet(version_path(squad_path, epoch_id))
        squad_health(stored, as_of).write.mode("overwrite").parquet(version_path(health_path, epoch_id))
    return handle


def start_edit_stream(spark: SparkSession, landing: str, base_path: str, squad_path: str,
                      health_path: str, checkpoint: str, as_of: dt.date | str = DEFAULT_AS_OF,
                      files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start applying edits landed in ``landing`` to the squad table stored at ``base_path``.

    ``base_path`` holds the squad table (columns of ``ingest_rosters``) before
    any edit; versions of the edited squad and of squad health go to
    ``squad_path`` and ``health_path``.
    """
    edits = (spark.readStream.schema(EDIT_SCHEMA)
             .option("maxFilesPerTrigger", files_per_trigger).parquet(landing))
    writer = (winning_edits(edits).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(apply_batch(base_path, squad_path, health_path, as_of)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_squad(spark: SparkSession, squad_path: str, base_path: str) -> DataFrame:
    """The squad table after the last committed micro-batch (the base table before any)."""
    if latest_version(spark, squad_path) is None:
        return spark.read.parquet(base_path).withColumn("edited", F.lit(False))
    return read_latest(spark, squad_path)


def current_health(spark: SparkSession, health_path: str) -> DataFrame:
    return read_latest(spark, health_path)
