"""Micro-batch helpers shared by the streaming jobs.

Each job drains a file stream with ``foreachBatch``.  Every output and every
piece of state a batch writes goes to a partition named by the batch id, so a
replayed batch (after a failure) overwrites exactly what it wrote before and
a restart from the checkpoint neither loses nor repeats rows.  State for
batch ``n`` is read from the partitions of batches before ``n``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.session import path_exists

EPOCH = "batch_epoch"


def write_epoch(df: DataFrame, path: str, epoch: int, *partitions: str) -> None:
    """Write one batch's rows under ``batch_epoch=<epoch>``, replacing a replay.  Further
    ``partitions`` let later batches read a part of it."""
    (df.withColumn(EPOCH, F.lit(epoch).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partitions, EPOCH).parquet(path))


def read_before(spark: SparkSession, path: str, epoch: int) -> DataFrame | None:
    """Rows written by earlier batches, or None before the first write."""
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path).filter(F.col(EPOCH) < epoch)


def prior_max(batch: DataFrame, order: str, value: str, before: Column | None) -> DataFrame:
    """Per distinct ``order`` value of the batch: the greatest ``value`` among
    batch rows with a strictly smaller ``order``, combined with ``before``
    (the greatest value of earlier batches).

    The batch is first reduced to one row per order value (map-side), and the
    running maximum is taken per day block with small per-block offsets, so
    no single task holds the whole batch.
    """
    per = batch.groupBy(order).agg(F.max(value).alias("_v"))
    blk = F.to_date(F.col(order))
    b = per.withColumn("_blk", blk)
    blocks = b.groupBy("_blk").agg(F.max("_v").alias("_bm"))
    # One row per day block of the batch.
    offs = blocks.withColumn("_off", F.max("_bm").over(
        Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1))).drop("_bm")
    within = Window.partitionBy("_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    out = b.join(F.broadcast(offs), "_blk").withColumn("_prior", F.greatest(F.col("_off"), F.max("_v").over(within)))
    if before is not None:
        out = out.withColumn("_prior", F.greatest(F.col("_prior"), before))
    return out.select(order, "_prior")


def drain(
    spark: SparkSession,
    source_dir: str,
    checkpoint: str,
    handle: Callable[[DataFrame, int], None],
    *,
    schema=None,
    glob: str | None = None,
    max_files: int | None = None,
) -> None:
    """Process every file available now under ``source_dir`` with ``handle``."""
    reader = spark.readStream
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if schema is None:
        probe = spark.read
        if glob:
            probe = probe.option("pathGlobFilter", glob)
        schema = probe.parquet(source_dir).schema
    reader = reader.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    q = (reader.parquet(source_dir).writeStream.foreachBatch(handle)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
