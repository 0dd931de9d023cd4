"""Dimension loading: calendar, unknown members, type-1 and type-2 history.

History dimensions carry ``effective_from``, ``effective_to`` (NULL while
current) and ``is_current``.  Change detection is NULL-safe by default: a
value changing to or from NULL is a change.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierlake.functions import date_key
from tierlake.functions.columns import KEY_TIME_FORMAT

HISTORY_COLUMNS = ["effective_from", "effective_to", "is_current"]


def _differs(a: str, b: str, attributes: Sequence[str], null_safe: bool = True) -> Column:
    cond = F.lit(False)
    for c in attributes:
        if null_safe:
            cond = cond | ~F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
        else:
            cond = cond | F.coalesce(F.col(f"{a}.{c}") != F.col(f"{b}.{c}"), F.lit(False))
    return cond


def hashed_key(*parts: Column) -> Column:
    """A positive 60-bit surrogate: the first 15 hex digits of the SHA-256 of
    the parts joined by ``_``."""
    return F.conv(F.substring(F.sha2(F.concat_ws("_", *parts), 256), 1, 15), 16, 10).cast(T.LongType())


def version_key(business_key: Column, effective_from: Column) -> Column:
    """Surrogate of a later version: hash of the business key and its start."""
    return hashed_key(business_key.cast("string"), F.date_format(effective_from, KEY_TIME_FORMAT))


# --------------------------------------------------------------------------- calendar


def calendar(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive (a bounded range)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)), F.expr("INTERVAL 1 DAY"))).alias("full_date")
    )


#: Month-day pairs that are holidays in the calendar dimension.
DEFAULT_HOLIDAYS = ("01-01", "07-04", "11-25", "12-25")


def date_attributes(dates: DataFrame, holidays: Sequence[str] = DEFAULT_HOLIDAYS) -> DataFrame:
    """Calendar attributes of a ``full_date`` column (ISO weeks, Sunday = 1)."""
    d = F.col("full_date")
    return dates.select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.dayofweek(d).cast("bigint").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofmonth(d).cast("bigint").alias("day_of_month"),
        F.dayofyear(d).cast("bigint").alias("day_of_year"),
        F.weekofyear(d).cast("bigint").alias("week_of_year"),
        F.month(d).cast("bigint").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).cast("bigint").alias("quarter"),
        F.year(d).cast("bigint").alias("year"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        F.date_format(d, "MM-dd").isin(list(holidays)).alias("is_holiday"),
    )


def date_dimension(
    spark: SparkSession,
    extra_dates: DataFrame | None = None,
    start: str = "2020-01-01",
    end: str = "2030-12-31",
    existing: DataFrame | None = None,
) -> DataFrame:
    """Calendar from ``start`` to ``end`` plus every date in ``extra_dates``
    (column ``full_date``), adding only dates ``existing`` lacks."""
    dates = calendar(spark, start, end)
    if extra_dates is not None:
        dates = dates.unionByName(extra_dates.select("full_date")).distinct()
    rows = date_attributes(dates)
    if existing is not None:
        rows = existing.unionByName(rows.join(existing.select("date_key"), "date_key", "left_anti"))
    return rows


# --------------------------------------------------------------------------- unknown members


def insert_missing(dim: DataFrame, members: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Add member rows whose key the dimension lacks.  Returns the new
    dimension and the members with an ``inserted`` flag."""
    present = dim.select(F.col(key).alias("_k")).distinct().withColumn("_present", F.lit(True))
    flagged = members.join(present, members[key] == F.col("_k"), "left").withColumn(
        "inserted", F.col("_present").isNull()
    ).drop("_k", "_present")
    added = flagged.filter("inserted").drop("inserted")
    return dim.unionByName(added), flagged


# --------------------------------------------------------------------------- type 1


def scd1_merge(dim: DataFrame, source: DataFrame, keys: Sequence[str], attributes: Sequence[str]) -> DataFrame:
    """Type 1: matched keys take the source's attributes in place, new keys are
    inserted as current, keys absent from the source stay as they are."""
    keys = list(keys)
    s = source.select(*keys, *attributes).alias("s")
    d = dim.alias("d")
    cond = [F.col(f"d.{k}") == F.col(f"s.{k}") for k in keys]
    joined = d.join(s, cond, "full_outer")
    in_source = F.col(f"s.{keys[0]}").isNotNull()
    out = []
    for c in dim.columns:
        if c == "is_current":
            out.append(F.coalesce(F.col(f"d.{c}"), F.lit(True)).alias(c))
        elif c in keys or c in attributes:
            out.append(F.when(in_source, F.col(f"s.{c}")).otherwise(F.col(f"d.{c}")).alias(c))
        else:
            out.append(F.col(f"d.{c}").alias(c))
    return joined.select(*out)


# --------------------------------------------------------------------------- type 2


def scd2_merge(
    dim: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str],
    load_ts: Column,
    surrogate: Callable[[DataFrame], Column] | None = None,
    *,
    surrogate_column: str | None = None,
    null_safe: bool = True,
) -> DataFrame:
    """One type-2 load at ``load_ts``.

    A key with no current row gets a current version; a current row whose
    attributes differ is closed at ``load_ts`` and a new version opened; keys
    absent from the source stay.  ``surrogate(df)`` gives the new versions'
    surrogate key column from the source row, ``effective_from`` and ``_new``
    (true for a key seen for the first time).
    """
    keys = list(keys)
    current = dim.filter("is_current").alias("d")
    history = dim.filter(~F.col("is_current"))
    s = source.select(*keys, *attributes).alias("s")
    cond = [F.col(f"d.{k}") == F.col(f"s.{k}") for k in keys]
    joined = current.join(s, cond, "full_outer")
    has_d = F.col(f"d.{keys[0]}").isNotNull()
    has_s = F.col(f"s.{keys[0]}").isNotNull()
    changed = has_d & has_s & _differs("d", "s", attributes, null_safe)
    kept_or_closed = joined.filter(has_d).select(
        *[F.col(f"d.{c}").alias(c) for c in dim.columns if c not in ("effective_to", "is_current")],
        F.when(changed, load_ts).otherwise(F.col("d.effective_to")).alias("effective_to"),
        F.when(changed, F.lit(False)).otherwise(F.col("d.is_current")).alias("is_current"),
    ).select(*dim.columns)
    opened = joined.filter((~has_d & has_s) | changed).select(
        *[F.col(f"s.{c}").alias(c) for c in keys + list(attributes)],
        load_ts.alias("effective_from"),
        F.lit(None).cast("timestamp").alias("effective_to"),
        F.lit(True).alias("is_current"),
        (~has_d).alias("_new"),
    )
    if surrogate_column:
        opened = opened.withColumn(surrogate_column, surrogate(opened) if surrogate else F.lit(None))
    return history.unionByName(kept_or_closed).unionByName(opened.select(*dim.columns))


def scd2_from_snapshots(
    snapshots: DataFrame,
    key: str,
    attributes: Sequence[str],
    snapshot_ts: str,
    *,
    null_safe: bool = True,
) -> DataFrame:
    """Type-2 history from successive full snapshots, equal to applying
    :func:`scd2_merge` once per snapshot in time order.

    A key absent from a snapshot keeps its current row, so each key's current
    version after any snapshot holds the attributes of that key's latest
    appearance.  A new version therefore starts exactly where a key's
    appearance differs from its previous appearance; this is computed with one
    ``lag`` per key instead of one merge per snapshot.  Exact repeats count once.
    """
    rows = snapshots.select(key, *attributes, snapshot_ts).distinct()
    w = Window.partitionBy(key).orderBy(snapshot_ts)
    prev = [F.lag(F.col(c)).over(w).alias(f"_p_{c}") for c in attributes]
    marked = rows.select("*", F.row_number().over(w).alias("_n"), *prev)
    if null_safe:
        diff = [~F.col(c).eqNullSafe(F.col(f"_p_{c}")) for c in attributes]
    else:
        diff = [F.coalesce(F.col(c) != F.col(f"_p_{c}"), F.lit(False)) for c in attributes]
    change = F.lit(False)
    for d in diff:
        change = change | d
    starts = marked.filter((F.col("_n") == 1) | change)
    w2 = Window.partitionBy(key).orderBy(snapshot_ts)
    return starts.select(
        key,
        *attributes,
        F.col(snapshot_ts).alias("effective_from"),
        F.lead(snapshot_ts).over(w2).alias("effective_to"),
        (F.col("_n") == 1).alias("_first"),
    ).withColumn("is_current", F.col("effective_to").isNull())


def scd2_effective_dated(
    versions: DataFrame,
    key: str,
    attributes: Sequence[str],
    start: str,
    order: Sequence[str],
    *,
    null_safe: bool = True,
) -> DataFrame:
    """Type-2 history where the source supplies each version and its start.

    Versions are taken per key in ``order``; one whose attributes all equal
    the current version's is ignored, otherwise it becomes current and the
    previous version ends at its start.  Because an ignored version equals
    the current one, comparing each version with the one just before it is
    the same test.  Exact repeats count once.
    """
    rows = versions.distinct()
    w = Window.partitionBy(key).orderBy(*order)
    prev = [F.lag(F.col(c)).over(w).alias(f"_p_{c}") for c in attributes]
    marked = rows.select("*", F.row_number().over(w).alias("_n"), *prev)
    change = F.lit(False)
    for c in attributes:
        change = change | (
            ~F.col(c).eqNullSafe(F.col(f"_p_{c}")) if null_safe else F.coalesce(F.col(c) != F.col(f"_p_{c}"), F.lit(False))
        )
    kept = marked.filter((F.col("_n") == 1) | change).drop("_n", *[f"_p_{c}" for c in attributes])
    w2 = Window.partitionBy(key).orderBy(*order)
    return kept.withColumn("_end", F.lead(start).over(w2))
