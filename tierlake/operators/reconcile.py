"""Reconciling a migrated table with its source.

Row hashes are SHA-256 of ``name:value`` text; table checksums are
order-free (sums of hash slices), so they can be computed in parallel and
compared across engines; chunk ledgers keep an ordered digest per bounded key
range so a copy can be verified and resumed chunk by chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierlake.functions import row_hash

CHUNK_SIZE = 10000


def with_row_hash(df: DataFrame, exclude: Sequence[str] = ("id",), name: str = "row_hash") -> DataFrame:
    return df.withColumn(name, row_hash(df.schema, tuple(exclude)))


def _slice(h: Column, i: int) -> Column:
    return F.conv(F.substring(h, 1 + 15 * i, 15), 16, 10).cast(T.DecimalType(20, 0))


def hash_digest(hashes: DataFrame, column: str = "row_hash", group_by: Sequence[str] = ()) -> DataFrame:
    """Order-free digest of a multiset of hex hashes: the row count and the
    sums of four 60-bit slices, hashed again.  Repeats change it (a sum, not
    an XOR) and the order and partitioning of rows do not."""
    h = F.col(column)
    agg = hashes.groupBy(*group_by).agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.sum(_slice(h, i)).cast(T.DecimalType(38, 0)).alias(f"_s{i}") for i in range(4)],
    )
    text = F.concat_ws(":", F.col("row_count").cast("string"), *[F.coalesce(F.col(f"_s{i}").cast("string"), F.lit("0")) for i in range(4)])
    return agg.select(*group_by, F.col("row_count").cast("bigint").alias("row_count"), F.sha2(text, 256).alias("checksum"))


def multiset_differences(left: DataFrame, right: DataFrame, column: str = "row_hash") -> DataFrame:
    """Hash values whose multiplicity differs between two tables (exact)."""
    lc = left.groupBy(column).agg(F.count(F.lit(1)).alias("_l"))
    rc = right.groupBy(column).agg(F.count(F.lit(1)).alias("_r"))
    return lc.join(rc, column, "full_outer").filter(~F.coalesce(F.col("_l"), F.lit(0)).eqNullSafe(F.coalesce(F.col("_r"), F.lit(0))))


def table_checksums(source: DataFrame, target: DataFrame, names: tuple[str, str]) -> DataFrame:
    """One row per table: rows, order-free checksum and whether the two
    multisets of row hashes are equal (checked exactly, not by digest)."""
    s = with_row_hash(source, exclude=())
    t = with_row_hash(target, exclude=())
    digests = hash_digest(s).select(F.lit(names[0]).alias("table_name"), "*").unionByName(
        hash_digest(t).select(F.lit(names[1]).alias("table_name"), "*"))
    same = multiset_differences(s.select("row_hash"), t.select("row_hash")).agg(
        (F.count(F.lit(1)) == 0).alias("matches"))
    return digests.crossJoin(same).select("table_name", "row_count", "checksum", "matches")


def running_total(df: DataFrame, order: str, value: str, name: str, block: int = 1024) -> DataFrame:
    """Running sum of ``value`` in ``order`` without a single-task window:
    blocks of ``block`` consecutive order values are summed, the block sums
    get a (small) global running sum, and each block adds its own prefix."""
    b = F.floor(F.col(order) / block)
    with_block = df.withColumn("_blk", b)
    sums = with_block.groupBy("_blk").agg(F.sum(value).alias("_bsum"))
    # One row per block of chunks: far fewer rows than the table has keys.
    offsets = sums.withColumn("_off", F.sum("_bsum").over(Window.orderBy("_blk")) - F.col("_bsum"))
    within = Window.partitionBy("_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        with_block.join(offsets.select("_blk", "_off"), "_blk")
        .withColumn(name, (F.col("_off") + F.sum(value).over(within)).cast("bigint"))
        .drop("_blk", "_off")
    )


def chunk_ledger(df: DataFrame, key: str = "id", size: int = CHUNK_SIZE, origin: Column | int | None = None) -> DataFrame:
    """Per key-range chunk: first and last key, rows, ordered checksum (SHA-256
    of the row hashes in key order, equal keys in hash order), running rows,
    completed flag and the resume point (greatest key).

    A chunk holds at most ``size`` distinct keys, so gathering its hashes in
    order touches a bounded group.
    """
    hashed = with_row_hash(df, exclude=(key,))
    if origin is None:
        origin_df = df.agg(F.min(key).alias("_origin"), F.max(key).alias("resume_after"))
        hashed = hashed.crossJoin(origin_df)
        o = F.col("_origin")
    else:
        o = origin if isinstance(origin, Column) else F.lit(origin)
        hashed = hashed.crossJoin(df.agg(F.max(key).alias("resume_after")))
    chunked = hashed.withColumn("chunk_no", F.floor((F.col(key) - o) / size).cast("bigint"))
    per_chunk = chunked.groupBy("chunk_no").agg(
        F.min(key).alias("first_key"),
        F.max(key).alias("last_key"),
        F.count(F.lit(1)).alias("rows"),
        F.sha2(F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct(F.col(key).alias("k"), F.col("row_hash").alias("h")))),
                        lambda s: s["h"]), "|"), 256).alias("checksum"),
        F.max("resume_after").alias("resume_after"),
    )
    ledger = running_total(per_chunk, "chunk_no", "rows", "running_rows")
    return ledger.select(
        "chunk_no", F.col("first_key").cast("bigint").alias("first_key"), F.col("last_key").cast("bigint").alias("last_key"),
        F.col("rows").cast("bigint").alias("rows"), "checksum", "running_rows",
        F.lit(True).alias("completed"), F.col("resume_after").cast("bigint").alias("resume_after"),
    )


def verify_chunks(source_ledger: DataFrame, target_ledger: DataFrame) -> DataFrame:
    """Chunks present on either side; verified when both have equal rows and checksum."""
    s = source_ledger.select("chunk_no", F.col("rows").alias("source_rows"), F.col("checksum").alias("source_checksum"))
    t = target_ledger.select("chunk_no", F.col("rows").alias("target_rows"), F.col("checksum").alias("target_checksum"))
    j = s.join(t, "chunk_no", "full_outer")
    return j.select(
        "chunk_no",
        F.coalesce("source_rows", F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce("target_rows", F.lit(0)).cast("bigint").alias("target_rows"),
        "source_checksum", "target_checksum",
        F.coalesce(
            (F.col("source_rows") == F.col("target_rows")) & (F.col("source_checksum") == F.col("target_checksum")),
            F.lit(False),
        ).alias("verified"),
    )


def row_diff(source: DataFrame, target: DataFrame, key: str = "id") -> DataFrame:
    """Every key whose rows differ: missing, extra, duplicated or changed
    (with the differing columns in table order).  Exact, NULL-safe comparison.

    Each side is first reduced to one row per key with its count (map-side
    combined), so a key repeated many times in the target costs one row.
    """
    cols = [c for c in source.columns if c != key]

    def per_key(df: DataFrame, tag: str) -> DataFrame:
        return df.groupBy(key).agg(
            F.count(F.lit(1)).alias(f"{tag}_rows"),
            F.max(F.struct(*[F.col(c) for c in cols])).alias(tag),
        )

    j = per_key(source, "s").join(per_key(target, "t"), key, "full_outer")
    sr = F.coalesce(F.col("s_rows"), F.lit(0))
    tr = F.coalesce(F.col("t_rows"), F.lit(0))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}")), F.lit(c)) for c in cols
    ]))
    status = (
        F.when(tr == 0, "missing").when(sr == 0, "extra").when(tr > 1, "duplicated")
        .when(F.size(changed) > 0, "changed")
    )
    out = j.select(
        F.col(key), status.alias("status"),
        F.when((sr == 1) & (tr == 1), changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        sr.cast("bigint").alias("source_rows"), tr.cast("bigint").alias("target_rows"),
    )
    return out.filter(F.col("status").isNotNull())


def null_distribution(df: DataFrame, table_name: str) -> DataFrame:
    """Total, non-NULL and NULL rows per column, in one aggregate."""
    agg = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)])
    entries = F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"), F.col(f"c{i}").alias("non_null_rows"))
        for i, c in enumerate(df.columns)
    ])
    return agg.select("_n", F.inline(entries)).select(
        F.lit(table_name).alias("table_name"), "column_name",
        F.col("_n").cast("bigint").alias("total_rows"),
        F.col("non_null_rows").cast("bigint").alias("non_null_rows"),
        (F.col("_n") - F.col("non_null_rows")).cast("bigint").alias("null_rows"),
        "pos",
    )


def orphan_count(child: DataFrame, column: str, parent: DataFrame, parent_column: str, parent_label: str,
                 broadcast_parent: bool = False) -> DataFrame:
    """Child rows whose non-NULL key has no parent (NULL keys are not orphans)."""
    keys = parent.select(F.col(parent_column).alias("_pk")).distinct()
    if broadcast_parent:
        keys = F.broadcast(keys)
    orphans = child.filter(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("_pk"), "left_anti")
    return orphans.agg(F.count(F.lit(1)).cast("bigint").alias("orphans")).select(
        F.lit(column).alias("child_column"), F.lit(parent_label).alias("parent"), "orphans")
