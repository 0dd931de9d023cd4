"""Streaming jobs: change-log replication, continuous trip cleaning and
windowed failure alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.operators import reconcile as rc
from tierlake.plans.trips import DROPOFF, PICKUP, SILVER_COLUMNS, TIME_COLUMNS, derive_trip_fields
from tierlake.session import configure, input_version, lake_folder, run_folder
from tierlake.streaming import arrivals as ar
from tierlake.streaming.changes import apply_to_replica, run_change_stream
from tierlake.functions import exact_timestamp
from tierlake.tables import FEED_COLUMNS, read_table, table_files, utc_timestamps


def progress_folder(spark: SparkSession, data_dir: str, name: str, table: str) -> str:
    """Where a stream over one table keeps its progress and output.  A restart resumes
    there; a table that was written anew, whose file a stream wouldn't read again, gets
    another folder and is read in full."""
    return lake_folder(spark, data_dir, f"{name}-{input_version(spark, data_dir, [table])}")


# --------------------------------------------------------------------------- change log


def replicate(spark: SparkSession, data_dir: str, root: str, max_files: int | None = None) -> DataFrame:
    """Drain the change log into the state table and return the state."""
    state = f"{root}/change_state"
    run_change_stream(spark, *table_files(spark, data_dir, "row_changes"), state, f"{root}/checkpoint", max_files=max_files)
    return spark.read.parquet(state)


def apply_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The source trip table kept in step with its change log."""
    configure(spark)
    root = progress_folder(spark, data_dir, "replica", "row_changes")
    state = replicate(spark, data_dir, root)
    replica = apply_to_replica(read_table(spark, data_dir, "legacy_trips"), state)
    replica.write.mode("overwrite").parquet(f"{root}/replica")
    return spark.read.parquet(f"{root}/replica")


def reconcile_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change log on source and migrated copy; keys still differing."""
    configure(spark)
    root = run_folder(spark, "replica-pair")
    state = replicate(spark, data_dir, root)
    source = apply_to_replica(read_table(spark, data_dir, "legacy_trips"), state)
    target = apply_to_replica(read_table(spark, data_dir, "migrated_trips"), state)
    return rc.row_diff(source, target)


# --------------------------------------------------------------------------- trip feed

LATE_AFTER_DAYS = 45
TRIP_KEY = ["VendorID", PICKUP, "PULocationID", "DOLocationID"]


def refine_batch(spark: SparkSession, root: str, batch: DataFrame, epoch: int) -> None:
    """One micro-batch of raw feed rows: quarantine unparsable times, drop
    late rows, keep the first arrival per trip key, quarantine impossible
    trips and append the rest to the silver sink.

    A row is late by the greatest pickup that arrived before it.  Pickups after their
    own arrival are wrong and don't count there.  Seen keys are kept by pickup date; only
    the dates that can still be on time are read, so the state in use stays bounded."""
    rows = utc_timestamps(batch).select(*FEED_COLUMNS).withColumns({c: exact_timestamp(c) for c in TIME_COLUMNS})
    untimed = rows.filter(F.col(PICKUP).isNull() | F.col(DROPOFF).isNull())
    timed = rows.filter(F.col(PICKUP).isNotNull() & F.col(DROPOFF).isNotNull())

    seen_max = ar.read_before(spark, f"{root}/state_max_pickup", epoch)
    before = None
    if seen_max is not None:
        m = seen_max.agg(F.max("max_pickup")).first()[0]
        before = F.lit(m).cast("timestamp") if m is not None else None
    credible = rows.filter(F.col(PICKUP) <= F.col("ingested_at"))
    prior = ar.prior_max(credible, "ingested_at", PICKUP, before)
    judged = timed.join(prior, "ingested_at", "left")
    on_time = judged.filter(F.col("_prior").isNull()
                            | (F.col(PICKUP) >= F.col("_prior") - F.expr(f"INTERVAL {LATE_AFTER_DAYS} DAYS")))

    others = [c for c in FEED_COLUMNS if c not in TRIP_KEY and c != "ingested_at"]
    first = on_time.groupBy(*TRIP_KEY).agg(
        F.min(F.struct("ingested_at", *others)).alias("r")).select(*TRIP_KEY, "r.*")
    seen = ar.read_before(spark, f"{root}/state_seen", epoch)
    if seen is not None:
        if before is not None:
            seen = seen.filter(F.col("pickup_date") >= F.to_date(before - F.expr(f"INTERVAL {LATE_AFTER_DAYS} DAYS")))
        cond = [first[k].eqNullSafe(seen[k]) for k in TRIP_KEY]
        first = first.join(seen.select(*TRIP_KEY), cond, "left_anti")
    first = first.select(*FEED_COLUMNS)

    ok = F.coalesce((F.col(DROPOFF) > F.col(PICKUP)) & (F.col("trip_distance") > 0) & (F.col("total_amount") >= 0),
                    F.lit(False))
    checks = F.array_compact(F.array(
        F.when(~F.coalesce(F.col(DROPOFF) > F.col(PICKUP), F.lit(False)), F.lit("dropoff_after_pickup")),
        F.when(~F.coalesce(F.col("trip_distance") > 0, F.lit(False)), F.lit("positive_distance")),
        F.when(~F.coalesce(F.col("total_amount") >= 0, F.lit(False)), F.lit("non_negative_total")),
    ))
    quarantined = first.filter(~ok).withColumn("_failed_checks", checks).unionByName(
        untimed.withColumn("_failed_checks", F.array(F.lit("parse_times"))))
    ar.write_epoch(derive_trip_fields(first.filter(ok)).select(*SILVER_COLUMNS), f"{root}/silver", epoch)
    ar.write_epoch(quarantined, f"{root}/quarantine", epoch)
    ar.write_epoch(first.select(*TRIP_KEY, F.to_date(PICKUP).alias("pickup_date")), f"{root}/state_seen", epoch, "pickup_date")
    ar.write_epoch(credible.agg(F.max(PICKUP).alias("max_pickup")), f"{root}/state_max_pickup", epoch)


def run_refine_stream(spark: SparkSession, source_dir: str, root: str, glob: str | None = None,
                      max_files: int | None = None) -> DataFrame:
    ar.drain(spark, source_dir, f"{root}/checkpoint", lambda b, e: refine_batch(spark, root, b, e),
             glob=glob, max_files=max_files)
    return spark.read.parquet(f"{root}/silver").select(*SILVER_COLUMNS)


def stream_refine_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously clean the trip feed; returns the silver sink's rows."""
    configure(spark)
    root = progress_folder(spark, data_dir, "clean-trips", "trip_feed")
    folder, files = table_files(spark, data_dir, "trip_feed")
    return run_refine_stream(spark, folder, root, glob=files)


# --------------------------------------------------------------------------- failures

STATUS_METRICS = ["pipeline_status", "spark_job_status", "warehouse_job_status", "deploy_status"]
LATE_AFTER = "1 day"


def on_time_failures(spark: SparkSession, root: str, batch: DataFrame, epoch: int) -> None:
    """Passes on the failures of one micro-batch but for late ones: more than a day older
    than the newest sample received before them.  One row without a failure tells how
    far the samples have come."""
    rows = utc_timestamps(batch)
    seen = ar.read_before(spark, f"{root}/state_max_ts", epoch)
    before = None
    if seen is not None:
        m = seen.agg(F.max("max_ts")).first()[0]
        before = F.lit(m).cast("timestamp") if m is not None else None
    prior = ar.prior_max(rows, "received_at", "ts", before)
    failed = rows.filter(F.col("metric_name").isin(STATUS_METRICS) & (F.upper(F.trim("value_text")) == "FAILED"))
    judged = failed.join(prior, "received_at", "left")
    on_time = judged.filter(F.col("_prior").isNull() | (F.col("ts") >= F.col("_prior") - F.expr(f"INTERVAL {LATE_AFTER}")))
    newest = rows.agg(F.max("ts").alias("ts"))
    ar.write_epoch(on_time.select("ts", F.lit(1).alias("failures")).unionByName(newest.withColumn("failures", F.lit(0))), f"{root}/failures", epoch)
    ar.write_epoch(newest.withColumnRenamed("ts", "max_ts"), f"{root}/state_max_ts", epoch)


def count_windows(spark: SparkSession, root: str) -> DataFrame:
    """Failures per minute from what :func:`on_time_failures` passed on.

    A window is appended to the table ``windows`` once, when the watermark has passed its end.
    The result adds the windows that are still open, from the stream's state."""
    passed_on = (spark.readStream.schema(f"ts timestamp, failures int, {ar.EPOCH} bigint").parquet(f"{root}/failures")
                 .withWatermark("ts", LATE_AFTER))
    counts = passed_on.groupBy(F.window("ts", "60 seconds").alias("w")).agg(F.sum("failures").alias("failures"))
    closed = counts.filter("failures > 0").select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "failures")
    checkpoint = f"{root}/windows-checkpoint"
    (closed.writeStream.outputMode("append").format("parquet").option("path", f"{root}/windows")
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
    state = spark.read.format("statestore").load(checkpoint)
    still_open = state.select(F.col("key.*"), F.col("value.*")).toDF("w", "failures").filter("failures > 0")
    emitted = spark.read.schema("window_start timestamp, window_end timestamp, failures bigint").parquet(f"{root}/windows")
    every = emitted.unionByName(still_open.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "failures"))
    return every.withColumn("alert", F.col("failures") > 0)


def windowed_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures per minute window from the metric stream; alert on any."""
    configure(spark)
    root = progress_folder(spark, data_dir, "failure-minutes", "metric_points")
    folder, files = table_files(spark, data_dir, "metric_points")
    ar.drain(spark, folder, f"{root}/checkpoint", lambda b, e: on_time_failures(spark, root, b, e), glob=files)
    return count_windows(spark, root)
