"""Table upkeep: creating the star's tables, listing, dropping and expiring
partitions, and reclustering the fact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.plans.fact_table import CODEC
from tierlake.plans.trips import silver_table
from tierlake.plans.warehouse import FACT_COLUMNS, open_warehouse
from tierlake.session import configure, run_folder
from tierlake.sources.files import managed_database

H = "effective_from timestamp, effective_to timestamp, is_current boolean"
MONEY = "decimal(38,9)"

#: DDL of the star and flat tables: (name, columns, partition column).
STAR_TABLES = [
    ("dim_date", "date_key bigint, full_date date, day_of_week bigint, day_name string, day_of_month bigint, "
     "day_of_year bigint, week_of_year bigint, month bigint, month_name string, quarter bigint, year bigint, "
     "is_weekend boolean, is_holiday boolean", None),
    ("dim_vendor", f"vendor_key bigint, vendor_id bigint, vendor_name string, contact_email string, "
     f"service_tier string, {H}", None),
    ("dim_payment_type", f"payment_type_key bigint, payment_type_id bigint, payment_type_name string, "
     f"is_electronic boolean, {H}", None),
    ("dim_rate_code", f"rate_code_key bigint, rate_code_id bigint, rate_code_name string, description string, {H}", None),
    ("dim_location", f"location_key bigint, location_id bigint, borough string, zone string, service_zone string, "
     f"latitude double, longitude double, {H}", None),
    ("dim_customer", f"customer_key bigint, customer_id string, first_name string, last_name string, email string, "
     f"customer_segment string, {H}", None),
    ("fact_taxi_trips",
     "trip_key string, trip_id string, vendor_key bigint, payment_type_key bigint, rate_code_key bigint, "
     "pickup_location_key bigint, dropoff_location_key bigint, customer_key bigint, pickup_date_key bigint, "
     "dropoff_date_key bigint, pickup_datetime timestamp, dropoff_datetime timestamp, passenger_count bigint, "
     f"trip_distance double, fare_amount {MONEY}, extra_amount {MONEY}, mta_tax {MONEY}, tip_amount {MONEY}, "
     f"tolls_amount {MONEY}, improvement_surcharge {MONEY}, total_amount {MONEY}, trip_duration_minutes double, "
     "tip_percentage double, average_speed_mph double, weekend_flag boolean, peak_hour_flag boolean, "
     "load_timestamp timestamp, batch_id string, source_execution_id string, source_manifest string, "
     "data_quality_score double, trip_date date", "trip_date"),
    ("fact_trips", "Trip_Id string, VendorID bigint, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, "
     "passenger_count bigint, trip_distance double, RatecodeID bigint, PULocationID bigint, DOLocationID bigint, "
     "payment_type bigint, fare_amount double, tip_amount double, total_amount double, trip_duration_minutes double, "
     "tip_percentage double, average_speed_mph double, weekend_flag boolean, peak_hour_flag boolean", None),
    ("dim_customers", "SK_Customer_Id string, NK_Customer_Number string, First_Name string, Last_Name string, "
     "Email string, Customer_Segment string, Effective_Start_Date timestamp, Effective_End_Date timestamp, "
     "Is_Current_Flag boolean", None),
    ("fact_sales", f"Sales_Id string, Order_Timestamp timestamp, Date_Key bigint, SK_Customer_Id string, "
     f"SK_Product_Id string, Store_Id string, Quantity_Sold bigint, Total_Sales_Amount {MONEY}, "
     f"Tax_Amount {MONEY}, Discount_Amount {MONEY}", None),
]


def create_star_tables(spark: SparkSession, database: str) -> DataFrame:
    """Create every star and flat table that does not exist yet; existing
    tables and their rows are left alone.  One row per table."""
    rows = []
    for name, columns, part in STAR_TABLES:
        exists = spark.catalog.tableExists(name, database)
        if not exists:
            clause = f" PARTITIONED BY ({part})" if part else ""
            spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({columns}) USING parquet{clause}")
        ncols = len(spark.table(f"{database}.{name}").columns)
        rows.append((name, ncols, part, not exists))
    return spark.createDataFrame(rows, "table_name string, column_count int, partition_column string, created boolean")


def partition_stats(spark: SparkSession, path: str) -> DataFrame:
    """Rows, file bytes and last change per silver partition (yyyyMM), newest
    first.  Per-file figures come from the scan's file metadata, so each
    file's size is counted once however many rows it holds."""
    df = spark.read.parquet(path).select("pickup_year", "pickup_month", "_metadata")
    files = df.groupBy("pickup_year", "pickup_month", F.col("_metadata.file_path").alias("f")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("_metadata.file_size").alias("bytes"),
        F.max("_metadata.file_modification_time").alias("modified"))
    parts = files.groupBy("pickup_year", "pickup_month").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.sum("bytes").cast("bigint").alias("bytes"),
        F.max("modified").alias("last_modified"))
    return parts.select(
        F.format_string("%04d%02d", "pickup_year", "pickup_month").alias("partition_id"),
        "rows", "bytes", "last_modified",
    ).orderBy(F.desc("partition_id"))


def stored_fact_table(spark: SparkSession, data_dir: str) -> str:
    """Build the star and store its fact as a managed table partitioned by
    ``trip_date``; returns the qualified table name."""
    wh = open_warehouse(spark, data_dir)
    table = f"{managed_database(spark, 'star')}.fact_taxi_trips"
    wh.fact(spark).write.format("parquet").option("compression", CODEC).partitionBy("trip_date").saveAsTable(table)
    return table


def drop_partition(spark: SparkSession, table: str, partition_id: str) -> None:
    """Delete one ``yyyyMMdd`` day from storage and catalog; an absent day is a no-op."""
    day = f"{partition_id[:4]}-{partition_id[4:6]}-{partition_id[6:8]}"
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (trip_date = DATE'{day}')")


def expire_partitions(spark: SparkSession, table: str, as_of: str, retention_days: int) -> DataFrame:
    """Drop every daily partition older than ``as_of`` minus the retention.

    The partition list is catalog metadata (one value per day), so it is
    safe to bring to the driver; the rows are never read.
    """
    before = spark.table(table).groupBy("trip_date").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    cutoff = F.date_sub(F.to_date(F.lit(as_of)), retention_days)
    report = before.withColumn("expired", F.col("trip_date") < cutoff)
    stored = run_folder(spark, "expiry-report")
    report.write.mode("overwrite").parquet(stored)
    expired = [r[0] for r in spark.read.parquet(stored).filter("expired").select("trip_date").collect()]
    if expired:
        specs = ", ".join(f"PARTITION (trip_date = DATE'{d.isoformat()}')" for d in expired)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")
    return spark.read.parquet(stored)


MAX_CLUSTER_COLUMNS = 4


def recluster(spark: SparkSession, table: str, columns: Sequence[str], *, partition_column: str = "trip_date",
              files_per_partition: int = 1) -> None:
    """Rewrite a table with rows in every data file ordered by up to four
    cluster columns, keeping its partitioning and rows.  More than four or unknown columns raise and change nothing.

    Rows are range-partitioned on (partition column, cluster columns), so a
    large day is spread over several writer tasks, each writing sorted files.
    """
    cols = list(columns)
    if not 1 <= len(cols) <= MAX_CLUSTER_COLUMNS:
        raise ValueError(f"cluster on 1 to {MAX_CLUSTER_COLUMNS} columns, got {len(cols)}")
    current = spark.table(table)
    unknown = [c for c in cols if c not in current.columns]
    if unknown:
        raise ValueError(f"unknown cluster columns {unknown}")
    configure(spark)  # with dynamic overwrite, old files stay until all new ones are written
    n = int(spark.conf.get("spark.sql.shuffle.partitions")) * files_per_partition
    (current.repartitionByRange(n, partition_column, *cols)
     .sortWithinPartitions(partition_column, *cols).write.insertInto(table, overwrite=True))


def _day_totals(df: DataFrame) -> DataFrame:
    return df.groupBy("trip_date").agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                                       F.sum("fare_amount").alias("total_fare"))


# --------------------------------------------------------------------------- jobs


def create_star_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    db = managed_database(spark, "star")
    return create_star_tables(spark, db)


def partition_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return partition_stats(spark, silver_table(spark, data_dir))


def drop_partition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    table = stored_fact_table(spark, data_dir)
    drop_partition(spark, table, "20240315")
    return spark.table(table).groupBy("trip_date").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def expire_partitions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    table = stored_fact_table(spark, data_dir)
    return expire_partitions(spark, table, "2024-06-30", 90)


CLUSTER_COLUMNS = ["vendor_key", "pickup_location_key", "dropoff_location_key", "payment_type_key"]


def recluster_table(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    table = stored_fact_table(spark, data_dir)
    recluster(spark, table, CLUSTER_COLUMNS)
    return _day_totals(spark.table(table).select(*FACT_COLUMNS))
