"""The whole migration of the trip table: snapshot, change log, verification, verdict.

Each phase keeps its progress beneath one folder.  A run that stopped goes on where it
was: copied chunks, applied log entries and a finished target aren't done again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.operators import reconcile as rc
from tierlake.plans import migration as mg
from tierlake.session import configure, input_version, lake_folder, path_exists
from tierlake.streaming.changes import apply_to_replica, latest_changes, run_change_stream
from tierlake.tables import read_table, table_files

#: The greatest replication lag, in seconds, at which the target may take over.
MAX_LAG = 5.0


def copy_snapshot(spark: SparkSession, source: DataFrame, root: str) -> DataFrame:
    """The source table as copied in verified chunks; the ledger lies beside it."""
    mg.copy_in_chunks(spark, source, f"{root}/snapshot", f"{root}/ledger")
    return spark.read.schema(source.schema).parquet(f"{root}/snapshot").select(*source.columns)


def catch_up(spark: SparkSession, data_dir: str, snapshot: DataFrame, root: str) -> DataFrame:
    """The target table: the snapshot with the change log applied, renamed and converted."""
    path = f"{root}/fact_taxi_trips"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        run_change_stream(spark, *table_files(spark, data_dir, "row_changes"), f"{root}/changes", f"{root}/checkpoint")
        state = spark.read.parquet(f"{root}/changes")
        mg.target_trips(apply_to_replica(snapshot, state)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def cutover_verdict(spark: SparkSession, data_dir: str, target: DataFrame) -> DataFrame:
    """Whether the target may take over, with the counts that decide it.

    It is compared row by row with the source's present state, which is worked out from the
    source table and the log themselves, not from the copy."""
    changes = read_table(spark, data_dir, "row_changes")
    source = mg.target_trips(apply_to_replica(read_table(spark, data_dir, "legacy_trips"), latest_changes(changes)))
    counts = mg.row_count_check(source, target, "fact_taxi_trips").drop("difference")
    differing = rc.row_diff(source, target, "trip_id").agg(F.count(F.lit(1)).alias("differing_keys"))
    orphans = mg.orphan_counts(spark, data_dir, target).agg(F.sum("orphans").alias("orphans"))
    log = changes.agg(F.max("change_seq").alias("log_position"))
    lag = mg.replication_lag(changes).agg(F.max("lag_seconds").alias("max_lag_seconds"))
    ready = F.col("matches") & (F.col("differing_keys") == 0) & (F.col("orphans") == 0) & (F.col("max_lag_seconds") <= MAX_LAG)
    return counts.crossJoin(differing).crossJoin(orphans).crossJoin(log).crossJoin(lag).withColumn(  # one row each
        "ready", F.coalesce(ready, F.lit(False)))


def run_migration(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Runs or resumes all phases; returns the target table.  The verdict is in ``<root>/verdict``."""
    configure(spark)
    snapshot = copy_snapshot(spark, read_table(spark, data_dir, "legacy_trips"), root)
    target = catch_up(spark, data_dir, snapshot, root)
    if not path_exists(spark, f"{root}/verdict/_SUCCESS"):
        cutover_verdict(spark, data_dir, target).coalesce(1).write.mode("overwrite").parquet(f"{root}/verdict")
    return target


def migrate_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip table under its target name and types, in step with the source's change log."""
    version = input_version(spark, data_dir, ["legacy_trips", "row_changes", "taxi_zones", "fleet_operators"])
    return run_migration(spark, data_dir, lake_folder(spark, data_dir, f"migration-{version}"))
