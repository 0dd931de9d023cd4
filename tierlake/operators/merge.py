"""Repeatable upserts on plain Parquet tables.

Parquet has no MERGE, so an upsert is expressed as an aggregate: for every
key, the *first* values come from the oldest row (the stored one, else the
earliest batch) and the *updated* values from the newest batch.  ``min`` and
``max`` over structs led by the batch order combine map-side, so a hot key is
reduced inside each input partition before the shuffle.

Applying many ordered batches at once gives the same table as applying them
one after another, and re-applying a batch that is already in gives the same
table again, which is what makes loads safe to repeat.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.operators.dealing import PART, deal_out
from tierlake.session import path_exists, run_folder

SEQ, LAST_SEQ = "_seq", "_last_seq"


class DuplicateKeyError(ValueError):
    """A batch carries the same merge key more than once and gives no order."""


def assert_unique_keys(batches: DataFrame, keys: Sequence[str], order: str | None = None) -> None:
    """Refuse batches with a repeated key within one batch.

    Hashes are compared first, which are shorter than most keys; only if some are equal, the
    keys themselves decide."""
    group = ([order] if order else []) + list(keys)
    if not batches.groupBy(F.xxhash64(*group)).count().filter(F.col("count") > 1).limit(1).count():
        return
    dup = batches.groupBy(*group).count().filter(F.col("count") > 1).limit(1).count()
    if dup:
        raise DuplicateKeyError(f"batch has repeated merge keys {list(keys)}; give an order to resolve them")


def replay_upserts(
    batches: DataFrame,
    keys: Sequence[str],
    order: str,
    update_columns: Sequence[str],
    *,
    target: DataFrame | None = None,
    target_order: Column | None = None,
    null_keys_never_match: bool = False,
    sort_by_keys: bool = False,
    sizes: Mapping | None = None,
) -> DataFrame:
    """Final table after upserting ``batches`` in ``order`` into ``target``.

    A new key inserts.  A key that matches keeps its first values for every
    column not in ``update_columns`` and takes the newest batch's values for
    those in it.  ``target_order`` tells which batch a stored row was last updated
    by, so that an older batch merged again changes nothing.  Nothing is deleted.  With ``null_keys_never_match`` a key
    holding a NULL never matches, so every such row is inserted as it comes.
    ``sort_by_keys`` deals the rows out in ranges of the keys and sorts them by these, so that
    a table laid out by its first key can be written without a further shuffle; the
    batches should then be stored, as they are read twice.  With ``sizes``, the number of rows of each
    value of the first key in batches and target, they are dealt out by these and read once.
    """
    keys = list(keys)
    columns = [c for c in batches.columns if c != order]
    rows = batches.select(*columns, F.col(order).alias(SEQ), F.col(order).alias(LAST_SEQ))
    if target is not None:
        kind = rows.schema[SEQ].dataType
        last = F.lit(None) if target_order is None else target_order
        rows = target.select(*columns, F.lit(None).cast(kind).alias(SEQ), last.cast(kind).alias(LAST_SEQ)).unionByName(rows)
    passthrough = None
    if null_keys_never_match:
        has_null = F.lit(False)
        for k in keys:
            has_null = has_null | F.col(k).isNull()
        passthrough = rows.filter(has_null).select(*columns)
        rows = rows.filter(~has_null)
    first_cols = [c for c in columns if c not in keys and c not in update_columns]
    upd_cols = [c for c in columns if c in update_columns]
    aggs = []
    if first_cols:
        aggs.append(F.min(F.struct(F.col(SEQ), *[F.col(c) for c in first_cols])).alias("_first"))
    if upd_cols:
        aggs.append(F.max(F.struct(F.col(LAST_SEQ), *[F.col(c) for c in upd_cols])).alias("_last"))
    by = list(keys)
    if sizes is not None:
        rows, by = deal_out(rows, keys, sizes), [*keys, PART]
    elif sort_by_keys:
        rows = rows.repartitionByRange(*keys)
    merged = rows.groupBy(*by).agg(*aggs)
    out = merged.select(
        *[
            F.col(c) if c in keys else (F.col(f"_first.{c}") if c in first_cols else F.col(f"_last.{c}")).alias(c)
            for c in columns
        ]
    )
    if passthrough is not None:
        out = out.unionByName(passthrough)
    return out


def upsert_partitions(
    spark: SparkSession,
    table_path: str,
    batches: DataFrame,
    keys: Sequence[str],
    order: str,
    update_columns: Sequence[str],
    partition_column: str,
    *,
    target_order: Column | None = None,
    sort_columns: Sequence[str] = (),
) -> list:
    """Upsert ``batches`` into the stored table, rewriting only the partitions
    they touch.  Returns the touched partition values.

    The merge key must include ``partition_column``.  The touched values are
    bounded metadata (dates), so they are collected to prune the stored side.
    The merged partitions are staged beside the table first, because a table
    cannot be overwritten while it is being read.  Single writer; not atomic
    across partitions.
    """
    assert_unique_keys(batches, keys, order)
    touched = [r[0] for r in batches.select(partition_column).distinct().collect()]
    if not touched:
        return []
    target = None
    if path_exists(spark, table_path):
        target = spark.read.parquet(table_path).filter(F.col(partition_column).isin(touched))
        target = target.select(*[c for c in batches.columns if c != order])
    merged = replay_upserts(batches, keys, order, update_columns, target=target, target_order=target_order)
    stage = run_folder(spark, "merge-stage")
    merged.write.mode("overwrite").parquet(stage)
    staged = spark.read.parquet(stage)
    writer_input = staged.sortWithinPartitions(partition_column, *sort_columns)
    (
        writer_input.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_column)
        .parquet(table_path)
    )
    return touched


def empty_partition(rows: DataFrame, table_path: str, column: str, value: object) -> None:
    """Leaves a partition of a stored table, whose columns ``rows`` has, without rows."""
    rows.drop(column).limit(0).write.mode("overwrite").parquet(f"{table_path}/{column}={value}")
