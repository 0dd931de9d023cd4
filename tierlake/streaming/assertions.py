"""Quality rules asserted on the trip feed while it arrives."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.operators.quality import TRIP_RULES, Rule
from tierlake.session import configure
from tierlake.streaming import arrivals as ar
from tierlake.streaming.jobs import progress_folder
from tierlake.tables import table_files, utc_timestamps

#: The share of rejected rows, in percent, above which an hour raises an alert.
ALERT_ABOVE = 10.0


def count_failures(batch: DataFrame, rules: Sequence[Rule] = TRIP_RULES) -> DataFrame:
    """Rows, failures per rule and rejected rows of each hour of arrival."""
    fails = [rule.fails(batch, null_fails=True) for rule in rules]
    return batch.groupBy(F.date_trunc("hour", "ingested_at").alias("window_start")).agg(
        F.count("*").alias("total_records"),
        F.array(*[F.count_if(f) for f in fails]).alias("failures"),
        F.count_if(F.array_contains(F.array(*fails), True)).alias("rejected_records"))


def hourly_assertions(counts: DataFrame, rules: Sequence[Rule] = TRIP_RULES) -> DataFrame:
    """A row per hour and rule from the counts of all micro-batches."""
    hours = counts.groupBy("window_start").agg(
        F.sum("total_records").alias("total_records"), F.sum("rejected_records").alias("rejected_records"),
        *[F.sum(F.col("failures")[i]).alias(f"f{i}") for i in range(len(rules))])
    by_rule = F.array(*[F.struct(F.lit(rule.rule_name).alias("rule_name"), F.col(f"f{i}").alias("failed_records")) for i, rule in enumerate(rules)])
    rejected = F.round(F.col("rejected_records") / F.col("total_records") * 100, 2)
    return hours.select("*", F.inline(by_rule)).select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "rule_name", "total_records",
        "failed_records", "rejected_records", rejected.alias("rejected_pct"), (rejected > ALERT_ABOVE).alias("alert"))


def assert_arrivals(spark: SparkSession, source_dir: str, root: str, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Counts what has arrived since the last run; returns the result over all runs.

    Each micro-batch stores a few counts an hour under its own id, so one that is repeated
    after a failure counts once."""
    ar.drain(spark, source_dir, f"{root}/checkpoint", lambda b, e: ar.write_epoch(count_failures(utc_timestamps(b)), f"{root}/counts", e),
             glob=glob, max_files=max_files)
    return hourly_assertions(spark.read.parquet(f"{root}/counts"))


def stream_quality_assertions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures of the trip rules per hour of arrival, with an alert if many rows are rejected."""
    configure(spark)
    root = progress_folder(spark, data_dir, "assertions", "trip_feed")
    folder, files = table_files(spark, data_dir, "trip_feed")
    return assert_arrivals(spark, folder, root, glob=files)
