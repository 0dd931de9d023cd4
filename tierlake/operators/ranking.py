"""Numbering and following rows within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierlake.session import run_folder


def number_in_groups(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Adds ``row_no``, from 1 for the row greatest by ``order`` (NULL lowest), and
    ``first``, that row as a struct, within each group of equal ``keys`` (NULLs equal).

    Groups aren't gathered in one task.  All rows are sorted into ranges by key and
    order; a range numbers its own part of a group, and goes on from the ranges before it
    if its first group began there.  Rows that tie are numbered in any order."""
    spark, folder = rows.sparkSession, run_folder(rows.sparkSession, "numbered")
    columns, keys = rows.columns, list(keys)
    # a random tail keeps many equal rows from being one range
    line = [*[F.col(k).asc_nulls_first() for k in keys], *[F.col(c).desc_nulls_last() for c in order], F.col("_tie")]
    ranged = rows.withColumn("_tie", F.rand(1)).repartitionByRange(*line).withColumn("_range", F.spark_partition_id())
    ranged.write.parquet(folder)
    stored = spark.read.parquet(folder)
    by_key = Window.partitionBy("_range", *keys).orderBy(*line[len(keys):])
    row = F.struct(*columns)
    numbered = stored.withColumns({"row_no": F.row_number().over(by_key), "first": F.first(row).over(by_key)})
    # what earlier ranges hold of the group that a range starts with: one row a range
    group = F.struct(*[F.struct(F.col(k).isNotNull().alias("known"), F.col(k).alias("value")).alias(k) for k in keys])
    starts = stored.groupBy("_range").agg(F.min(group).alias("_group")).withColumnRenamed("_range", "_later")
    earlier = stored.withColumn("_group", group).join(F.broadcast(starts), "_group").where("_range < _later")
    before = earlier.groupBy("_later", "_group").agg(F.count("*").alias("_before"), F.min("_range").alias("_first_range"))
    heads = numbered.where("row_no = 1").select(F.col("_range").alias("_first_range"), group.alias("_group"), F.col("first").alias("_first"))
    carried = before.join(heads, ["_first_range", "_group"]).select(F.col("_later").alias("_range"), "_group", "_before", "_first")
    found = numbered.withColumn("_group", group).join(F.broadcast(carried), ["_range", "_group"], "left")
    return found.select(
        *columns, (F.col("row_no") + F.coalesce("_before", F.lit(0))).cast("int").alias("row_no"), F.coalesce("_first", "first").alias("first"))


def with_next(rows: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Adds ``next``: the ``values``, as a struct, of the row that follows by ``order`` within
    the group of equal ``keys`` (NULLs equal), or NULL for the last.  ``order`` must not tie.

    Groups of any size are split over ranges, as in :func:`number_in_groups`; the last row
    of a range looks at the first one of the next range."""
    spark, folder = rows.sparkSession, run_folder(rows.sparkSession, "followed")
    columns, keys = rows.columns, list(keys)
    line = [F.col(c).asc_nulls_first() for c in [*keys, *order]]
    rows.repartitionByRange(*line).withColumn("_range", F.spark_partition_id()).write.parquet(folder)
    stored = spark.read.parquet(folder)
    value = F.struct(*values)
    followed = stored.withColumn("next", F.lead(value).over(Window.partitionBy("_range", *keys).orderBy(*line[len(keys):])))
    group = F.struct(*[F.struct(F.col(k).isNotNull().alias("known"), F.col(k).alias("value")).alias(k) for k in keys])
    heads = stored.groupBy("_range").agg(F.min(F.struct(group.alias("_group"), F.struct(*order), value.alias("_head"))).alias("h"))
    # one row a range
    carried = heads.select(F.lag("_range").over(Window.orderBy("_range")).alias("_range"), "h._group", "h._head")
    found = followed.withColumn("_group", group).join(F.broadcast(carried), ["_range", "_group"], "left")
    return found.select(*columns, F.coalesce("next", "_head").alias("next"))
