"""Reading the lake's input tables and the column lists they share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierlake.session import configure

#: The raw trip feed's columns, in delivery order.
FEED_COLUMNS = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "Trip_Id",
    "customer_id", "source_file", "ingested_at",
]

#: Money columns of the feed, in order.
MONEY_COLUMNS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount",
]


def utc_timestamps(df: DataFrame) -> DataFrame:
    """Read zone-less timestamps as UTC instants (``timestamp``), keeping column order."""
    casts = {
        f.name: F.col(f.name).cast(T.TimestampType())
        for f in df.schema.fields
        if isinstance(f.dataType, T.TimestampNTZType)
    }
    return df.withColumns(casts) if casts else df


def table_files(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """The folder and the file name pattern under which a stream finds an input table,
    which may be one file or a folder of files."""
    folder = data_dir.rstrip("/")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}.parquet")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return (f"{folder}/{name}.parquet", "*") if files.getFileStatus(path).isDirectory() else (folder, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table, ``<data_dir>/<name>.parquet``, with UTC timestamps."""
    configure(spark)
    return utc_timestamps(spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet"))
