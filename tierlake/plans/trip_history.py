"""Every version of each source trip, from the snapshot and the change log.

The history table restores the trips as they stood after any log entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.operators.ranking import with_next
from tierlake.session import configure, run_folder
from tierlake.streaming.changes import CHANGED_COLUMNS
from tierlake.tables import read_table

VERSION_COLUMNS = ["from_seq", "to_seq", "from_ts", "to_ts"]


def trip_history(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per version, with the log entries that opened and ended it.

    Entries apply in the order of ``change_seq``; a repeated one counts once.  A DELETE ends
    the open version, any other entry also opens a new one.  Columns that the log
    lacks keep the snapshot's values, NULL for trips that only the log knows.  A row of
    the snapshot has no opening entry, and a version in force no ending one."""
    entry = ["row_key", "commit_ts", F.upper(F.trim("op")).alias("op"), *CHANGED_COLUMNS]
    entries = changes.groupBy("change_seq").agg(F.max(F.struct(*entry)).alias("e")).select("change_seq", "e.*")
    opened = with_next(entries, ["row_key"], ["change_seq"], ["change_seq", "commit_ts"]).where("op <> 'DELETE'")
    first = entries.groupBy(F.col("row_key").alias("id")).agg(F.min(F.struct("change_seq", "commit_ts")).alias("next"))
    start = [F.lit(None).cast("bigint").alias("from_seq"), F.col("next.change_seq").alias("to_seq"),
             F.lit(None).cast("timestamp").alias("from_ts"), F.col("next.commit_ts").alias("to_ts")]
    others = [c for c in snapshot.columns if c != "id"]
    before = snapshot.join(first, "id", "left").select("id", *start, *others)
    kept = [c for c in others if c not in CHANGED_COLUMNS]
    known = snapshot.groupBy("id").agg(F.max(F.struct(*kept)).alias("known"))
    values = [(F.col(c).cast(snapshot.schema[c].dataType) if c in CHANGED_COLUMNS else F.col(f"known.{c}")).alias(c) for c in others]
    after = opened.withColumnRenamed("row_key", "id").join(known, "id", "left").select(
        "id", F.col("change_seq").alias("from_seq"), F.col("next.change_seq").alias("to_seq"),
        F.col("commit_ts").alias("from_ts"), F.col("next.commit_ts").alias("to_ts"), *values)
    return before.unionByName(after)


def trips_as_of(history: DataFrame, change_seq: int) -> DataFrame:
    """The trip table as it stood after a log entry."""
    since = F.col("from_seq").isNull() | (F.col("from_seq") <= change_seq)
    until = F.col("to_seq").isNull() | (F.col("to_seq") > change_seq)
    return history.where(since & until).drop(*VERSION_COLUMNS)


def source_trip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the history of the source trips and returns it as stored."""
    configure(spark)
    path = run_folder(spark, "trip-history")
    trip_history(read_table(spark, data_dir, "legacy_trips"), read_table(spark, data_dir, "row_changes")).write.parquet(path)
    return spark.read.parquet(path)
