"""How each trip date's revenue moved with every later landing.

The ledger is kept beside the fact table.  A landing day's entries hold as long as the days
up to it are the same, so a new day adds entries and leaves the earlier ones; a day that
comes late or again renews those from there on.
"""

from __future__ import annotations

import hashlib
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.plans import warehouse as wh
from tierlake.plans.fact_table import BATCH, FACT_KEY, MERGED, FactTable
from tierlake.session import path_exists

#: Narrow enough for sums and differences to keep all nine decimals.
AMOUNT = "decimal(28,9)"
ENTRY_SCHEMA = (
    "landing_date date, trip_date date, trips_inserted bigint, trips_updated bigint, revenue_before decimal(38,9), "
    "added_revenue decimal(38,9), corrected_revenue decimal(38,9), revenue_after decimal(38,9)"
)


def histories(table: FactTable) -> dict[date, str]:
    """Per merged landing day, a name for the days up to it and their rows (one entry a day)."""
    names, seen = {}, hashlib.sha256()
    for day, (state, digest) in sorted(table.log().items()):
        if state == MERGED:
            seen.update(f"{day}:{digest};".encode())
            names[day] = seen.hexdigest()[:24]
    return names


def day_amounts(table: FactTable, days: list[date]) -> DataFrame:
    """Each trip that some landing days delivered, with its amount before and after the merge."""
    amount = lambda c: F.coalesce(F.col(c).cast(AMOUNT), F.lit(0).cast(AMOUNT))
    if len(days) == 1:
        report = table.day_report(days[0])
        return report.select(F.lit(days[0]).alias(BATCH), "trip_date", (F.col("change") == "inserted").alias("new"),
                             amount("old_total_amount").alias("before"), amount("new_total_amount").alias("after"))
    by_trip = Window.partitionBy(*FACT_KEY).orderBy(BATCH)  # a row a landing day at most
    rows = table.deliveries().select(BATCH, *FACT_KEY, amount("total_amount").alias("after"))
    seen = rows.withColumn("before", F.lag("after").over(by_trip)).where(F.col(BATCH).isin(days))
    return seen.select(BATCH, "trip_date", F.col("before").isNull().alias("new"), F.coalesce("before", F.lit(0).cast(AMOUNT)).alias("before"), "after")


def ledger_entries(changes: DataFrame, earlier: DataFrame) -> DataFrame:
    """The entries of some landing days, which continue those of ``earlier`` ones."""
    moved = (F.col("after") - F.col("before")).cast(AMOUNT)
    total = lambda test: F.coalesce(F.sum(F.when(test, moved)), F.lit(0)).cast(AMOUNT)
    sums = changes.groupBy(BATCH, "trip_date").agg(
        F.count_if("new").alias("trips_inserted"), F.count_if(~F.col("new")).alias("trips_updated"),
        total(F.col("new")).alias("added_revenue"), total(~F.col("new")).alias("corrected_revenue"))
    last = earlier.groupBy("trip_date").agg(F.max_by("revenue_after", BATCH).cast(AMOUNT).alias("_start"))
    by_date = Window.partitionBy("trip_date").orderBy(BATCH)  # a row a landing day at most
    net = (F.col("added_revenue") + F.col("corrected_revenue")).cast(AMOUNT)
    start = F.coalesce("_start", F.lit(0).cast(AMOUNT))
    found = sums.join(last, "trip_date", "left").withColumn("revenue_after", (start + F.sum(net).over(by_date).cast(AMOUNT)).cast(AMOUNT))
    columns = [c.split() for c in ENTRY_SCHEMA.split(", ")]
    return found.withColumn("revenue_before", F.col("revenue_after") - net).select(*[F.col(name).cast(kind).alias(name) for name, kind in columns])


def read_ledger(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """The stored entries of some landing days, by the names of their histories."""
    if not names or not path_exists(spark, path):
        return spark.createDataFrame([], ENTRY_SCHEMA)
    return spark.read.schema(f"{ENTRY_SCHEMA}, history string").parquet(path).where(F.col("history").isin(names)).drop("history")


def update_ledger(table: FactTable) -> DataFrame:
    """The ledger of a fact table, after adding the landing days that it lacks."""
    spark, root = table.spark, f"{table.root}/restatements"
    names, done = histories(table), set()
    if path_exists(spark, f"{root}-done"):
        done = {r[0] for r in spark.read.schema("history string").parquet(f"{root}-done").collect()}  # one entry a day
    # entries build on the days before them, so those from the first missing day on are due
    due = {day: name for day, name in names.items() if day >= min((d for d, n in names.items() if n not in done), default=date.max)}
    if due:
        earlier = read_ledger(spark, root, [name for day, name in names.items() if day not in due])
        entries = ledger_entries(day_amounts(table, list(due)), earlier)
        history = spark.createDataFrame(list(due.items()), f"{BATCH} date, history string")
        (entries.join(F.broadcast(history), BATCH).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("history").parquet(root))
        history.select("history").coalesce(1).write.mode("append").parquet(f"{root}-done")
    return read_ledger(spark, root, list(names.values()))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """What late trips added to each trip date's revenue, and what re-sent trips corrected."""
    table = wh.open_fact_table(spark, data_dir)
    wh.merge_new_days(spark, data_dir, table)
    return update_ledger(table)
