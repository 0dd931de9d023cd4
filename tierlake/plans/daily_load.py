"""The batch flow end to end, safe to repeat, and the work on single landing days.

land -> refine (silver) -> quality suite -> quarantine -> gate per landing
date -> merge passing dates into the fact table -> refresh the marts for the trip
dates they touch.

Only landing dates whose rows are new or have changed are gated and merged, so a
rerun with the same input changes no table.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.operators import quality as q
from tierlake.operators.merge import empty_partition, replay_upserts
from tierlake.plans import analytics as an
from tierlake.plans import warehouse as wh
from tierlake.plans.fact_table import BATCH, REFUSED, FactTable, day_digests, rows_landed_on
from tierlake.plans.quality_runs import EXECUTION_ID, QUARANTINED_AT, write_split
from tierlake.plans.trips import refine, successful_feed, write_silver
from tierlake.session import configure, path_exists, run_folder
from tierlake.sources.landing import land_feed, require_landed
from tierlake.tables import FEED_COLUMNS, read_table

GATE_THRESHOLD = 70.0


@dataclass
class LoadPaths:
    root: str

    def __getattr__(self, name: str) -> str:
        return f"{self.root}/{name}"


def refresh_marts(fact: DataFrame, root: str, dates: list[date]) -> None:
    """Recompute the executive and geographic marts for the given trip dates
    only, reading just those fact partitions."""
    rows = fact.where(F.col("trip_date").isin(dates))
    left = {r[0] for r in rows.select("trip_date").distinct().collect()}
    for name, build in an.MART_BUILDERS.items():
        mart = build(rows)
        if left:
            an.store_mart(mart, f"{root}/{name}", an.MART_SORT[name])
        for day in set(dates) - left:
            empty_partition(mart, f"{root}/{name}", "trip_date", day)


def stored_mart(fact: DataFrame, root: str, name: str) -> DataFrame:
    """A mart as stored; before the first load, the empty mart of an empty fact."""
    empty = an.MART_BUILDERS[name](fact.limit(0))
    if not path_exists(fact.sparkSession, f"{root}/{name}"):
        return empty
    return fact.sparkSession.read.schema(empty.schema).parquet(f"{root}/{name}").select(*empty.columns)


def run_daily_loads(spark: SparkSession, data_dir: str, root: str, threshold: float = GATE_THRESHOLD) -> FactTable:
    """Run every stage over the feed; returns the fact table, with the marts beside it.

    A landing date passes the gate if its silver rows score at least the threshold."""
    configure(spark)
    p = LoadPaths(root)
    table = FactTable(spark, root)
    feed = read_table(spark, data_dir, "trip_feed")
    manifests = read_table(spark, data_dir, "feed_manifests")

    require_landed(land_feed(feed, p.landing))
    landed = spark.read.parquet(f"{p.landing}/rows").select(*feed.columns)
    write_silver(refine(successful_feed(landed, manifests)), p.silver)

    rules = q.run_suite(landed, q.TRIP_RULES).withColumn("execution_id", F.lit(EXECUTION_ID))
    rules.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("execution_id").json(
        p.quality_rules)
    write_split(q.quarantine_split(landed, q.TRIP_RULES, EXECUTION_ID, QUARANTINED_AT), p.quarantine)

    pending = table.pending(day_digests(landed, manifests))
    if not pending:
        return table
    new = run_folder(spark, "gate")
    rows = rows_landed_on(landed, pending)
    d = wh.master_dimensions(spark, data_dir)
    silver = wh.stored_batches(rows, manifests, d, f"{new}/silver")
    (wh.batch_scores(silver.drop("customer_key")).withColumn("loaded", F.col("overall_score") >= threshold).coalesce(1).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(p.gate))
    passed = {r[0] for r in spark.read.parquet(p.gate).where(F.col("loaded") & F.col(BATCH).isin(list(pending))).select(BATCH).collect()}
    passing = {day: digest for day, digest in pending.items() if day in passed}
    if passing:
        batches = wh.batch_fact_rows(silver.where(F.col(BATCH).isin(list(passing))), d, wh.stored_scores(rows, new))
        table.merge(batches, passing)
        refresh_marts(table.rows(), root, table.touched_by(*passing))
    if len(passing) < len(pending):
        table.note(REFUSED, {day: digest for day, digest in pending.items() if day not in passing})
    return table


def daily_trip_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole flow and return the executive mart as stored."""
    table = run_daily_loads(spark, data_dir, run_folder(spark, "daily"))
    return stored_mart(table.rows(), table.root, "executive_mart")


def refresh_analytics_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every batch, refreshing the marts for touched dates only, publish
    the eight views and report per trip date the rows of each mart and of the
    fact with the day's revenue."""
    table = run_daily_loads(spark, data_dir, run_folder(spark, "marts"), threshold=float("-inf"))
    fact = table.rows()
    an.publish_views(spark, wh.Warehouse(table.root, table.fact_path, wh.with_calendar(wh.master_dimensions(spark, data_dir), fact, table.root)))
    ex = stored_mart(fact, table.root, "executive_mart").groupBy("trip_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("executive_rows"))
    geo = stored_mart(fact, table.root, "geographic_mart").groupBy("trip_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("geographic_rows"))
    facts = fact.groupBy("trip_date").agg(F.count(F.lit(1)).cast("bigint").alias("fact_rows"),
                                          F.sum("total_amount").alias("gross_revenue"))
    return facts.join(ex, "trip_date", "left").join(geo, "trip_date", "left").na.fill(
        0, ["executive_rows", "geographic_rows"]).select(
        "trip_date", "executive_rows", "geographic_rows", "fact_rows", "gross_revenue")


# --------------------------------------------------------------------------- single landing days


def merge_trip_day(spark: SparkSession, data_dir: str, landing_day: date | None = None) -> DataFrame:
    """Merges one landing day, by default the latest with trips, into the stored fact table.

    Returns a row per trip of the day: whether it was inserted or updated, and its tip,
    total and batch before and after.  Earlier days are merged first if they are
    missing.  A day merged before changes nothing and gives the same report."""
    table = wh.open_fact_table(spark, data_dir)
    wh.merge_new_days(spark, data_dir, table, landing_day)
    return table.day_report(landing_day or table.last_day())


def withdraw_landing(spark: SparkSession, data_dir: str, landing_day: date | None = None) -> DataFrame:
    """Takes a landing day, by default the second-latest with trips, out of a fact table.

    Works on a copy of the lake's table, whose own rows stay.  Returns the fact rows that
    are removed or altered, with tip, total and batch before and after."""
    source = wh.open_fact_table(spark, data_dir)
    wh.merge_new_days(spark, data_dir, source)
    day = landing_day or source.last_day(before=source.last_day())
    table = source.copy(run_folder(spark, "withdrawn"))
    refresh_marts(table.rows(), table.root, [r[0] for r in table.rows().select("trip_date").distinct().collect()])
    report = table.withdraw(day)
    refresh_marts(table.rows(), table.root, table.touched_by(*filter(None, [day])))
    return report


# --------------------------------------------------------------------------- refused days


def reload_refused(spark: SparkSession, data_dir: str, root: str, threshold: float = GATE_THRESHOLD) -> DataFrame:
    """Quarantines the bad rows of the landing days that the gate refused, scores the rest
    again and merges the days that now pass.  Returns the report of all days reloaded so far.

    What is left of a day is scored like any batch; if nothing is, it passes empty."""
    p, table = LoadPaths(root), FactTable(spark, root)
    refused = {day: digest for day, (state, digest) in table.log().items() if state == REFUSED}
    schema = ("score_before double, batch_rows bigint, quarantined_rows bigint, score_after double, loaded boolean, "
              f"rows_inserted bigint, rows_updated bigint, {BATCH} date")
    if refused:
        landed = rows_landed_on(spark.read.parquet(f"{p.landing}/rows").select(*FEED_COLUMNS), refused)
        new = run_folder(spark, "reload")
        d = wh.master_dimensions(spark, data_dir)
        silver = wh.stored_batches(landed, read_table(spark, data_dir, "feed_manifests"), d, f"{new}/silver")
        tagged, bad = q.tag_failures(silver, q.TRIP_RULES), F.size("_failed_rules") > 0
        (tagged.where(bad).drop("customer_key").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(p.reload_quarantine))
        clean = tagged.where(~bad).drop("_failed_rules", "_error_codes")
        counts = tagged.groupBy(BATCH).agg(F.count("*").alias("batch_rows"), F.count_if(bad).alias("quarantined_rows"))
        before = spark.read.parquet(p.gate).select(BATCH, F.col("overall_score").alias("score_before"))
        score = F.coalesce("overall_score", F.lit(100.0))
        (counts.join(before, BATCH).join(wh.batch_scores(clean.drop("customer_key")), BATCH, "left")
         .select("*", score.alias("score_after"), (score >= threshold).alias("loaded")).write.parquet(f"{new}/scores"))
        scores = spark.read.parquet(f"{new}/scores")
        passing = {r[0]: refused[r[0]] for r in scores.where("loaded").select(BATCH).collect()}  # one row a day
        if passing:
            batches = wh.batch_fact_rows(clean.where(F.col(BATCH).isin(list(passing))), d, wh.stored_scores(landed, new))
            table.merge(batches, passing)
            refresh_marts(table.rows(), root, table.touched_by(*passing))
        audit = spark.read.schema(f"rows_read bigint, rows_inserted bigint, rows_updated bigint, {BATCH} date").parquet(f"{root}/audit")
        merged = audit.where(F.col(BATCH).isin(list(passing))).drop("rows_read")
        report = scores.join(merged, BATCH, "left").na.fill(0, ["rows_inserted", "rows_updated"])
        (report.select(*[column.split()[0] for column in schema.split(", ")]).coalesce(1).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(p.reloads))
    if not path_exists(spark, p.reloads):
        return spark.createDataFrame([], schema).select(BATCH, *[c.split()[0] for c in schema.split(", ")[:-1]])
    stored = spark.read.schema(schema).parquet(p.reloads)
    return stored.select(BATCH, *[c for c in stored.columns if c != BATCH])


def reload_refused_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the daily flow, then recovers the landing days that its gate refused."""
    root = run_folder(spark, "recovered")
    run_daily_loads(spark, data_dir, root)
    return reload_refused(spark, data_dir, root)


# --------------------------------------------------------------------------- flat table

FLAT_COLUMNS = [
    "Trip_Id", "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
    "RatecodeID", "PULocationID", "DOLocationID", "payment_type", "fare_amount", "tip_amount", "total_amount",
    "trip_duration_minutes", "tip_percentage", "average_speed_mph", "weekend_flag", "peak_hour_flag",
]
FLAT_KEY = ["tpep_pickup_datetime", "VendorID", "Trip_Id"]
WIDEN = {"VendorID", "passenger_count", "RatecodeID", "PULocationID", "DOLocationID", "payment_type"}


def flat_rows(silver: DataFrame) -> DataFrame:
    return silver.select(BATCH, *[F.col(c).cast("bigint").alias(c) if c in WIDEN else F.col(c) for c in FLAT_COLUMNS])


def upsert_flat_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each landing date's silver rows into the flat trip table on
    (pickup, vendor, trip id); keys holding a NULL never match."""
    configure(spark)
    feed = read_table(spark, data_dir, "trip_feed")
    manifests = read_table(spark, data_dir, "feed_manifests")
    rows = flat_rows(wh.batch_silver(feed, manifests))
    others = [c for c in FLAT_COLUMNS if c not in FLAT_KEY]
    final = replay_upserts(rows, FLAT_KEY, BATCH, others, null_keys_never_match=True).select(*FLAT_COLUMNS)
    path = run_folder(spark, "fact_trips")
    final.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
