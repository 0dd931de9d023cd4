"""Jobs that load the star's dimensions on their own, each stored and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.operators import dimensions as dims
from tierlake.operators.cleaning import keep_latest
from tierlake.plans import warehouse as wh
from tierlake.plans.trips import refine, successful_feed
from tierlake.session import configure, run_folder
from tierlake.tables import read_table


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = run_folder(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*df.columns)


def build_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar 2020-2030 plus every pickup or dropoff date of a silver trip;
    a rebuild over the stored dimension adds only absent dates."""
    configure(spark)
    feed = read_table(spark, data_dir, "trip_feed")
    manifests = read_table(spark, data_dir, "feed_manifests")
    dates = wh.trip_dates(refine(successful_feed(feed, manifests)))
    first = _stored(spark, dims.date_dimension(spark, dates), "dim_date")
    return dims.date_dimension(spark, dates, existing=first)


def seed_unknown_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the -1 member of all six dimensions; seeding again inserts nothing."""
    configure(spark)
    tables = {
        "dim_date": dims.date_dimension(spark),
        "dim_vendor": wh.vendor_dimension(read_table(spark, data_dir, "fleet_operators")),
        "dim_payment_type": wh.payment_type_dimension(spark).filter(F.col("payment_type_key") != -1),
        "dim_rate_code": wh.rate_code_dimension(spark).filter(F.col("rate_code_key") != -1),
        "dim_location": wh.location_dimension(spark, read_table(spark, data_dir, "taxi_zones")),
        "dim_customer": wh.customer_dimension(read_table(spark, data_dir, "rider_snapshots")),
    }
    seeded, report = wh.seed_unknown(spark, tables)
    root = run_folder(spark, "seeded")
    for name, df in seeded.items():
        df.write.mode("overwrite").parquet(f"{root}/{name}")
    return report


def load_vendor_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return _stored(spark, wh.vendor_dimension(read_table(spark, data_dir, "fleet_operators")), "dim_vendor")


def load_payment_rate_scd1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both code dimensions loaded as type 1 (twice: the second load changes
    nothing) and reported together."""
    configure(spark)
    pay = wh.payment_type_dimension(spark)
    rate = wh.rate_code_dimension(spark)
    pay = dims.scd1_merge(_stored(spark, pay, "dim_payment_type"), pay, ["payment_type_id"],
                          ["payment_type_key", "payment_type_name", "is_electronic"])
    rate = dims.scd1_merge(_stored(spark, rate, "dim_rate_code"), rate, ["rate_code_id"],
                           ["rate_code_key", "rate_code_name", "description"])
    return pay.select(
        F.lit("payment_type").alias("dimension"), F.col("payment_type_key").alias("code_key"),
        F.col("payment_type_id").alias("code_id"), F.col("payment_type_name").alias("name"),
        "is_electronic", F.lit(None).cast("string").alias("description"), "is_current",
    ).unionByName(rate.select(
        F.lit("rate_code").alias("dimension"), F.col("rate_code_key").alias("code_key"),
        F.col("rate_code_id").alias("code_id"), F.col("rate_code_name").alias("name"),
        F.lit(None).cast("boolean").alias("is_electronic"), "description", "is_current",
    ))


def load_location_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One load of the zone lookup, then a reload that must change nothing."""
    configure(spark)
    zones = read_table(spark, data_dir, "taxi_zones")
    first = _stored(spark, wh.location_dimension(spark, zones), "dim_location")
    return wh.location_dimension(spark, zones, existing=first)


def load_customer_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return _stored(spark, wh.customer_history(read_table(spark, data_dir, "rider_snapshots")), "dim_customers")


def rider_history_as_of(spark: SparkSession, data_dir: str, as_of: str = "2023-07-01 00:00:00") -> DataFrame:
    """The rider dimension as it stood at ``as_of`` (UTC), for reports on past periods."""
    return wh.customers_as_of(wh.customer_history(read_table(spark, data_dir, "rider_snapshots")), as_of)


def keep_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest rider version per rider number (greatest start, then greatest id)."""
    riders = read_table(spark, data_dir, "rider_snapshots")
    return keep_latest(riders, ["NK_Customer_Number"], ["Effective_Start_Date"], tie_break=["SK_Customer_Id"])
