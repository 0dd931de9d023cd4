"""Bronze to silver for the trip feed.

The feed is read only through successful manifests, its times are parsed,
incomplete rows dropped, re-sent trips de-duplicated (latest landing wins),
impossible trips filtered and eight fields derived.  The same plan runs over
the whole feed or batch by batch (one batch per landing date), because the
de-duplication key simply gains the landing date.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tierlake.functions import exact_timestamp
from tierlake.operators.cleaning import drop_null_keys, keep_latest, parse_timestamps
from tierlake.operators.ranking import number_in_groups
from tierlake.session import configure, run_folder
from tierlake.tables import FEED_COLUMNS, read_table

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
TIME_COLUMNS = [PICKUP, DROPOFF]
#: Business key of a silver trip.
SILVER_KEY = ["VendorID", PICKUP]
#: Fields the silver layer adds to the feed columns.
DERIVED_COLUMNS = [
    "pickup_hour", "pickup_day", "pickup_month", "trip_duration_minutes",
    "tip_percentage", "average_speed_mph", "weekend_flag", "peak_hour_flag",
]
SILVER_COLUMNS = FEED_COLUMNS + DERIVED_COLUMNS
#: Partition columns of the stored silver table.
SILVER_PARTITIONS = ["pickup_year", "pickup_month"]


# --------------------------------------------------------------------------- manifests


def succeeded(status: Column) -> Column:
    """A manifest counts when its status, trimmed and in any case, is SUCCESS."""
    return F.upper(F.trim(status)) == "SUCCESS"


def latest_successful_manifests(manifests: DataFrame) -> DataFrame:
    """One row per payload URI named by a successful manifest: the landing with
    the latest ``timestamp_utc`` (ties to the greatest execution id)."""
    ok = manifests.filter(succeeded(F.col("status")))
    ts = F.to_timestamp(F.col("timestamp_utc"))
    best = ok.groupBy("payload_uri").agg(
        F.max(F.struct(ts.alias("ts"), F.col("execution_id").alias("execution_id"))).alias("m")
    )
    return best.select("payload_uri", F.col("m.execution_id").alias("execution_id"), F.col("m.ts").alias("manifest_ts"))


def read_manifest_payloads(feed: DataFrame, manifests: DataFrame) -> DataFrame:
    """Feed rows whose payload a successful manifest names, tagged with the
    landing that delivered them.  Repeated manifests never multiply rows: the
    manifest side is reduced to one row per payload before the join."""
    named = latest_successful_manifests(manifests)
    return feed.join(named, feed["source_file"] == named["payload_uri"], "inner").select(
        *[feed[c] for c in feed.columns], "execution_id", "manifest_ts"
    )


def successful_feed(feed: DataFrame, manifests: DataFrame) -> DataFrame:
    """Feed rows whose payload is named by at least one successful manifest."""
    uris = manifests.filter(succeeded(F.col("status"))).select(F.col("payload_uri").alias("source_file")).distinct()
    return feed.join(uris, "source_file", "left_semi").select(*feed.columns)


# --------------------------------------------------------------------------- refine


def valid_trip(df: DataFrame) -> Column:
    """dropoff after pickup, positive distance, non-negative total; NULL fails."""
    return F.coalesce(
        (F.col(DROPOFF) > F.col(PICKUP)) & (F.col("trip_distance") > 0) & (F.col("total_amount") >= 0),
        F.lit(False),
    )


def derive_trip_fields(df: DataFrame) -> DataFrame:
    """The eight silver fields, in one projection."""
    pu, do = F.col(PICKUP), F.col(DROPOFF)
    minutes = F.round((F.unix_seconds(do) - F.unix_seconds(pu)) / 60.0, 2)
    weekend = F.dayofweek(pu).isin(1, 7)
    return df.withColumns({
        "pickup_hour": F.hour(pu),
        "pickup_day": F.dayofmonth(pu),
        "pickup_month": F.month(pu),
        "trip_duration_minutes": minutes,
    }).withColumns({
        "tip_percentage": F.when(
            F.col("total_amount") > 0, F.round(F.col("tip_amount") / F.col("total_amount") * 100.0, 2)
        ).otherwise(F.lit(0.0)),
        "average_speed_mph": F.when(
            F.col("trip_duration_minutes") > 0,
            F.round(F.col("trip_distance") / (F.col("trip_duration_minutes") / 60.0), 2),
        ).otherwise(F.lit(0.0)),
        "weekend_flag": weekend,
        "peak_hour_flag": ~weekend & F.hour(pu).between(16, 19),
    })


def landing_date(df: DataFrame | None = None) -> Column:
    """UTC date a feed row landed."""
    return F.to_date(F.col("ingested_at"))


def dedupe_trips(parsed: DataFrame, batch_keys: Sequence[str] = (), sizes: Mapping | None = None) -> DataFrame:
    """Keep, per (batch, VendorID, pickup), the row greatest by ``ingested_at``
    and then by the other feed columns in order (NULL lowest).  Batches come out in order;
    ``sizes`` may tell how many rows each has."""
    keys = [*batch_keys, *SILVER_KEY[::-1]]  # by time within a batch
    order = ["ingested_at"]
    tie = [c for c in parsed.columns if c not in keys and c not in order]
    return keep_latest(parsed, keys, order, tie_break=tie, sort_by_keys=bool(batch_keys), sizes=sizes)


class CleaningCounts:
    """What a cleaning run read, dropped and wrote, observed while it writes."""

    def __init__(self) -> None:
        self._stages = [Observation() for _ in range(3)]

    def read(self, parsed: DataFrame) -> DataFrame:
        untimed = F.col(PICKUP).isNull() | F.col(DROPOFF).isNull()
        return parsed.observe(self._stages[0], F.count(F.lit(1)).alias("rows"), F.count_if(untimed).alias("invalid"))

    def latest(self, rows: DataFrame) -> DataFrame:
        return rows.observe(self._stages[1], F.count(F.lit(1)).alias("rows"))

    def written(self, rows: DataFrame) -> DataFrame:
        return rows.observe(self._stages[2], F.count(F.lit(1)).alias("rows"))

    def totals(self) -> dict[str, int]:
        """The counts of :func:`refine_metrics`, over all payloads.  Waits for the write."""
        read, latest, written = (stage.get for stage in self._stages)
        return {
            "records_read": read["rows"],
            "invalid_records": read["invalid"],
            "duplicate_records": read["rows"] - read["invalid"] - latest["rows"],
            "filtered_records": latest["rows"] - written["rows"],
            "records_written": written["rows"],
        }


def refine(feed: DataFrame, batch_keys: Sequence[str] = (), counts: CleaningCounts | None = None,
           keep: Sequence[str] = (), sizes: Mapping | None = None) -> DataFrame:
    """Silver trips from (already manifest-filtered) feed rows.

    ``batch_keys`` names extra columns (such as the landing date) so that each
    batch is refined on its own rows alone; they are kept in the output.
    ``counts`` learns the outcome once the result is written.  ``keep`` names further
    columns of the feed rows to pass on.  ``sizes`` counts the rows of each batch, which spares
    sampling them.
    """
    parsed = parse_timestamps(feed, TIME_COLUMNS)
    if counts:
        parsed = counts.read(parsed)
    latest = dedupe_trips(drop_null_keys(parsed, TIME_COLUMNS), batch_keys, sizes)
    if counts:
        latest = counts.latest(latest)
    kept = latest.filter(valid_trip(latest))
    if counts:
        kept = counts.written(kept)
    return derive_trip_fields(kept).select(*batch_keys, *SILVER_COLUMNS, *keep)


def dedupe_audit(feed: DataFrame) -> DataFrame:
    """For each row that de-duplication saw, its rank among the rows of its key, what it was
    (kept, repeat, resend or other_trip) and the row kept instead."""
    complete = drop_null_keys(parse_timestamps(feed, TIME_COLUMNS), TIME_COLUMNS)
    order = ["ingested_at", *[c for c in complete.columns if c not in SILVER_KEY and c != "ingested_at"]]
    found = number_in_groups(complete, SILVER_KEY, order)
    kept = F.col("first")
    same = lambda columns: reduce(and_, (F.col(c).eqNullSafe(kept[c]) for c in columns))
    kind = (F.when(F.col("row_no") == 1, "kept").when(same(order), "repeat")
            .when(same(["PULocationID", "DOLocationID", "Trip_Id"]), "resend").otherwise("other_trip"))
    shown = ["source_file", "ingested_at", "tip_amount", "total_amount"]
    valid = (kept[DROPOFF] > kept[PICKUP]) & (kept["trip_distance"] > 0) & (kept["total_amount"] >= 0)
    return found.select(*SILVER_KEY, "row_no", kind.alias("kind"), *shown, *[kept[c].alias(f"kept_{c}") for c in shown],
                        F.coalesce(valid, F.lit(False)).alias("in_silver"))


def refine_metrics(feed: DataFrame) -> DataFrame:
    """Per payload: rows read, invalid (NULL time after parsing), removed as
    duplicates, filtered as impossible and written.  The four outcomes add up
    to the rows read."""
    parsed = parse_timestamps(feed, TIME_COLUMNS)
    read = parsed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("records_read"),
        F.count_if(F.col(PICKUP).isNull() | F.col(DROPOFF).isNull()).alias("invalid_records"),
    )
    survivors = dedupe_trips(drop_null_keys(parsed, TIME_COLUMNS))
    kept = survivors.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("_survived"),
        F.count_if(valid_trip(survivors)).alias("records_written"),
    )
    out = read.join(kept, "source_file", "left").na.fill(0, ["_survived", "records_written"])
    return out.select(
        "source_file",
        F.col("records_read").cast("bigint").alias("records_read"),
        F.col("invalid_records").cast("bigint").alias("invalid_records"),
        (F.col("records_read") - F.col("invalid_records") - F.col("_survived")).cast("bigint").alias("duplicate_records"),
        (F.col("_survived") - F.col("records_written")).cast("bigint").alias("filtered_records"),
        F.col("records_written").cast("bigint").alias("records_written"),
    )


def write_silver(silver: DataFrame, path: str) -> None:
    """Store silver trips as Snappy Parquet by pickup year and month, replacing
    only the months present (so reruns leave the table unchanged)."""
    # No shuffle before the write: each task writes its own files per month,
    # sorted so it holds one open file at a time.  A month never funnels into
    # a single writer task.
    (
        silver.withColumn("pickup_year", F.year(F.col(PICKUP)))
        .sortWithinPartitions(*SILVER_PARTITIONS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*SILVER_PARTITIONS)
        .parquet(path)
    )


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*SILVER_COLUMNS)


def scan_date_range(silver: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Silver rows whose UTC pickup date lies in [start, end].  Both bounds are
    required so a read can never scan the whole table by accident."""
    if not start or not end:
        raise ValueError("scan_date_range needs both a start and an end date")
    d = F.to_date(F.col(PICKUP))
    cond = d.between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
    if "pickup_year" in silver.columns:
        # Month partitions overlapping the range, so the scan prunes files.
        first = F.to_date(F.lit(start))
        last = F.to_date(F.lit(end))
        ym = F.col("pickup_year") * 100 + F.col("pickup_month")
        cond = cond & ym.between(F.year(first) * 100 + F.month(first), F.year(last) * 100 + F.month(last))
    return silver.filter(cond)


# --------------------------------------------------------------------------- jobs


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "trip_feed"), read_table(spark, data_dir, "feed_manifests")


def silver_table(spark: SparkSession, data_dir: str, name: str = "silver") -> str:
    """Refine the successful feed and store it; returns the silver folder.

    The write itself yields the run's counts, which are stored beside it (``<folder>-counts``)."""
    feed, manifests = _inputs(spark, data_dir)
    path, counts = run_folder(spark, name), CleaningCounts()
    write_silver(refine(successful_feed(feed, manifests), counts=counts), path)
    spark.createDataFrame([counts.totals()]).coalesce(1).write.json(f"{path}-counts")
    return path


def refine_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean silver trips, written by pickup year and month and read back."""
    configure(spark)
    return read_silver(spark, silver_table(spark, data_dir))


def refine_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-payload counts of the cleaning job's outcomes."""
    feed, manifests = _inputs(spark, data_dir)
    return refine_metrics(successful_feed(feed, manifests))


def silver_trip_dedupe_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which landing's row was kept per vendor and pickup time, and which it replaced."""
    feed, manifests = _inputs(spark, data_dir)
    return dedupe_audit(successful_feed(feed, manifests))


def read_manifest_payloads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows delivered by successful landings, tagged with the landing."""
    feed, manifests = _inputs(spark, data_dir)
    return read_manifest_payloads(feed, manifests)


def parse_timestamps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed with pickup and dropoff text turned into UTC timestamps."""
    feed = read_table(spark, data_dir, "trip_feed")
    return parse_timestamps(feed, TIME_COLUMNS)


def scan_date_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """March 2024 silver trips, read with partition pruning."""
    configure(spark)
    path = silver_table(spark, data_dir)
    stored = spark.read.parquet(path)
    return scan_date_range(stored, "2024-03-01", "2024-03-31").select(*SILVER_COLUMNS)


__all__ = [
    "exact_timestamp",
    "refine",
    "refine_metrics",
    "read_manifest_payloads",
    "successful_feed",
]
