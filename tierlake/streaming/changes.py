"""Applying a row-change log to a replica with Structured Streaming.

Each micro-batch is reduced to the latest entry per key (greatest log
sequence) and merged into a state table that keeps, per key, the greatest
sequence ever applied, deletes included.  ``max`` is idempotent and ignores
arrival order, so replayed micro-batches, late entries and any split of the
log give the same state; a key deleted at a higher sequence is never revived
by an older update.  The state is bucketed by key hash so each batch rewrites
only the buckets it touches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.session import path_exists

CHANGED_COLUMNS = ["vendor_id", "pickup_location_id", "fare_amount", "total_amount", "pickup_datetime"]
STATE_BUCKETS = 16


def latest_changes(changes: DataFrame, key: str = "row_key") -> DataFrame:
    """Per key, the entry with the greatest ``change_seq`` (op upper-cased)."""
    latest = changes.groupBy(key).agg(F.max(F.struct(
        F.col("change_seq"), F.upper(F.trim("op")).alias("op"), *[F.col(c) for c in CHANGED_COLUMNS])).alias("e"))
    return latest.select(key, "e.*")


def merge_state(spark: SparkSession, state_path: str, batch: DataFrame, key: str = "row_key",
                buckets: int = STATE_BUCKETS) -> None:
    """Fold one batch of changes into the stored per-key state (greatest sequence wins)."""
    latest = latest_changes(batch, key).withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
    touched = [r[0] for r in latest.select("bucket").distinct().collect()]
    if not touched:
        return
    rows = latest
    if path_exists(spark, state_path):
        old = spark.read.parquet(state_path).filter(F.col("bucket").isin(touched))
        rows = old.select(*latest.columns).unionByName(latest)
    merged = rows.groupBy(key, "bucket").agg(F.max(F.struct(
        "change_seq", "op", *CHANGED_COLUMNS)).alias("e")).select(key, "e.*", "bucket")
    stage = f"{state_path}_stage/{uuid.uuid4().hex}"
    merged.write.mode("overwrite").parquet(stage)
    (spark.read.parquet(stage).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(state_path))


def run_change_stream(spark: SparkSession, changes_dir: str, file_glob: str, state_path: str,
                      checkpoint: str, schema=None, max_files: int | None = None) -> None:
    """Drain the change files available now into the state table.  Progress
    is kept under ``checkpoint``, so a restart continues where it stopped."""
    if schema is None:
        schema = spark.read.option("pathGlobFilter", file_glob).parquet(changes_dir).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.parquet(changes_dir)

    def apply(batch: DataFrame, epoch: int) -> None:
        merge_state(spark, state_path, batch)

    q = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def apply_to_replica(base: DataFrame, state: DataFrame, key: str = "id") -> DataFrame:
    """The replica after the changes: keys without changes keep all their
    rows; a key whose last change is a DELETE is absent; otherwise one row
    with the changed columns from the log and the rest from the base row
    (NULL for keys the base lacks)."""
    s = state.select(F.col("row_key").alias(key), "op", *[F.col(c).alias(f"_n_{c}") for c in CHANGED_COLUMNS])
    untouched = base.join(s.select(key), key, "left_anti")
    others = [c for c in base.columns if c != key]
    one_base = base.groupBy(key).agg(F.max(F.struct(*others)).alias("_b")).select(key, "_b.*")
    upserts = s.filter(F.col("op") != "DELETE").join(one_base, key, "left")
    changed = upserts.select(*[
        F.col(f"_n_{c}").cast(base.schema[c].dataType).alias(c) if c in CHANGED_COLUMNS else F.col(c)
        for c in base.columns
    ])
    return untouched.unionByName(changed)
