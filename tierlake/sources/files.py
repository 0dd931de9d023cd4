"""Column-pruned scans, CSV feeds, managed-table loads and contract casts."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierlake.functions import exact_timestamp
from tierlake.session import configure, run_folder
from tierlake.tables import read_table


def scan_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep the requested columns that exist, in the requested order; names
    the table lacks are skipped silently.  An empty list keeps everything.
    Applied to a Parquet scan, the projection reaches the reader's schema."""
    if not columns:
        return df
    have = set(df.columns)
    return df.select(*[F.col(f"`{c}`") for c in columns if c in have])


#: The typed schema of the trip feed delivered as CSV.
CSV_FEED_SCHEMA = T.StructType([
    T.StructField("VendorID", T.IntegerType()),
    T.StructField("tpep_pickup_datetime", T.TimestampType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("RatecodeID", T.IntegerType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("DOLocationID", T.IntegerType()),
    T.StructField("payment_type", T.IntegerType()),
    *[T.StructField(c, T.DoubleType()) for c in (
        "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
        "improvement_surcharge", "total_amount", "congestion_surcharge")],
])


def read_csv_feed(spark: SparkSession, path: str, schema: T.StructType = CSV_FEED_SCHEMA) -> DataFrame:
    """Read headed CSV with a fixed schema, keeping every line.

    Lines are read as text first and each field is converted with a ``try_``
    cast, so a field that does not convert becomes NULL and marks the line
    with ``bad_record`` while the rest of the line is kept; empty fields are
    NULL and not bad.
    """
    raw = (spark.read.option("header", "true").option("mode", "PERMISSIVE")
           .schema(T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])).csv(path))
    typed, bad = [], F.lit(False)
    for f in schema.fields:
        text = F.col(f.name)
        if isinstance(f.dataType, T.TimestampType):
            value = exact_timestamp(text)
        elif isinstance(f.dataType, T.StringType):
            value = text
        else:
            value = text.try_cast(f.dataType)
        typed.append(value.alias(f.name))
        bad = bad | (text.isNotNull() & value.isNull())
    return raw.select(*typed, bad.alias("bad_record"))


def write_csv_feed(df: DataFrame, path: str) -> None:
    """Write feed rows as headed CSV (NULL as an empty field)."""
    df.write.mode("overwrite").option("header", "true").option("emptyValue", "").option(
        "ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path)


def managed_database(spark: SparkSession, name: str = "lake") -> str:
    """A catalog database whose tables live under the shared folder."""
    db = f"{name}_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{run_folder(spark, db)}'")
    return db


def load_table(df: DataFrame, table: str, mode: str) -> int:
    """Load rows into a managed table by ``truncate`` (replace) or ``append``;
    returns the table's total row count afterwards."""
    if mode not in ("truncate", "append"):
        raise ValueError(f"unknown load mode {mode!r}")
    df.write.mode("overwrite" if mode == "truncate" else "append").format("parquet").saveAsTable(table)
    return df.sparkSession.table(table).count()


#: The flat trip table's contract: (column, type, required).
FLAT_TRIP_CONTRACT = [
    ("Trip_Id", T.StringType(), True),
    ("VendorID", T.LongType(), True),
    ("tpep_pickup_datetime", T.TimestampType(), True),
    ("tpep_dropoff_datetime", T.TimestampType(), True),
    ("passenger_count", T.LongType(), False),
    ("trip_distance", T.DoubleType(), True),
    ("RatecodeID", T.LongType(), False),
    ("PULocationID", T.LongType(), False),
    ("DOLocationID", T.LongType(), False),
    ("payment_type", T.LongType(), True),
    ("fare_amount", T.DoubleType(), True),
    ("tip_amount", T.DoubleType(), False),
    ("total_amount", T.DoubleType(), True),
]


def conform_to_contract(df: DataFrame, contract=FLAT_TRIP_CONTRACT) -> DataFrame:
    """Cast and order rows to a contract; ``violations`` names, in contract
    order, each column whose cast failed or whose required value is NULL."""
    cols, flags = [], []
    for name, dtype, required in contract:
        src = F.col(f"`{name}`") if name in df.columns else F.lit(None)
        if isinstance(dtype, T.TimestampType):
            value = exact_timestamp(src) if name in df.columns and isinstance(df.schema[name].dataType, T.StringType) \
                else src.try_cast(dtype)
        else:
            value = src.try_cast(dtype)
        cols.append(value.alias(name))
        failed = src.isNotNull() & value.isNull()
        if required:
            failed = failed | value.isNull()
        flags.append(F.when(failed, F.lit(name)))
    return df.select(*cols, F.array_compact(F.array(*flags)).alias("violations"))


# --------------------------------------------------------------------------- jobs

SCAN_REQUEST = ["VendorID", "fare_amount", "no_such_column", "PULocationID"]


def scan_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_columns(read_table(spark, data_dir, "trip_feed"), SCAN_REQUEST)


def scan_csv_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed's first 18 columns as headed CSV and read them back typed."""
    configure(spark)
    feed = read_table(spark, data_dir, "trip_feed")
    path = run_folder(spark, "csv-feed")
    write_csv_feed(feed.select(*[f.name for f in CSV_FEED_SCHEMA.fields]), path)
    return read_csv_feed(spark, path)


def load_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate-load then append-load the feed into one managed table."""
    configure(spark)
    feed = read_table(spark, data_dir, "trip_feed")
    table = f"{managed_database(spark)}.trip_feed_raw"
    first = load_table(feed, table, "truncate")
    second = load_table(feed, table, "append")
    return spark.createDataFrame([(1, "truncate", first), (2, "append", second)],
                                 "load_no int, mode string, total_rows bigint")


def conform_to_contract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_to_contract(read_table(spark, data_dir, "trip_feed"))
