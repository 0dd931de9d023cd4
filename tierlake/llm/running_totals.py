"""Running totals over a whole table in a global order, without one big window."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierlake.session import run_folder


def running_totals(rows: DataFrame, order: list[Column], value: str, total: str = "total") -> DataFrame:
    """The rows with ``total``: the sum of the long column ``value`` up to and including the row.

    Rows are sorted by range over all tasks and added up within each; the tasks' own
    sums, one number a task, then shift each range.  The sorted rows are written to the
    shared folder before, so every later read sees the same order.  Rows that tie in
    ``order`` are taken in any order."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            sums = before + np.cumsum(batch.column(value).to_numpy(zero_copy_only=False), dtype=np.int64)
            before = int(sums[-1]) if len(sums) else before
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sums)], [*batch.schema.names, total])

    spark, folder = rows.sparkSession, run_folder(rows.sparkSession, "running-totals")
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_range", F.spark_partition_id())
    schema = T.StructType([*ranged.schema.fields, T.StructField(total, T.LongType())])
    ranged.mapInArrow(task, schema).write.parquet(folder)
    stored = spark.read.schema(schema).parquet(folder)
    before, shift = 0, []
    for r in stored.groupBy("_range").agg(F.max(total).alias("n")).orderBy("_range").collect():  # one row a task
        shift.append((r["_range"], before))
        before += r["n"]
    shifts = F.broadcast(spark.createDataFrame(shift, "_range int, _before long"))
    return stored.join(shifts, "_range").withColumn(total, F.col(total) + F.col("_before")).select(*rows.columns, total)
