"""The trip fact table as it is kept between loads.

Stored beneath one folder: the fact rows by trip date, the rows that each landing day
delivered, a log of the days merged or withdrawn, reports of what a day changed, and the
load audit.  A new day touches only the trip dates it has trips for.  Because each
day's rows are kept, a day can be merged late, delivered again or taken back; the
dates concerned are then put together anew from what the other days delivered.

One process loads a table at a time.  A load that stops half-way isn't in the log, so the next
one repeats it, with the same outcome.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.operators.dealing import sizes_of
from tierlake.operators.merge import assert_unique_keys, empty_partition, replay_upserts
from tierlake.plans.trips import landing_date, succeeded
from tierlake.session import path_exists, run_folder

#: The fact's columns, in table order.
FACT_SCHEMA = (
    "trip_key string, trip_id string, vendor_key bigint, payment_type_key bigint, rate_code_key bigint, "
    "pickup_location_key bigint, dropoff_location_key bigint, customer_key bigint, pickup_date_key bigint, "
    "dropoff_date_key bigint, trip_date date, pickup_datetime timestamp, dropoff_datetime timestamp, "
    "passenger_count bigint, trip_distance double, fare_amount decimal(38,9), extra_amount decimal(38,9), "
    "mta_tax decimal(38,9), tip_amount decimal(38,9), tolls_amount decimal(38,9), improvement_surcharge decimal(38,9), "
    "total_amount decimal(38,9), trip_duration_minutes double, tip_percentage double, average_speed_mph double, "
    "weekend_flag boolean, peak_hour_flag boolean, load_timestamp timestamp, batch_id string, "
    "source_execution_id string, source_manifest string, data_quality_score double"
)
FACT_COLUMNS = [column.split()[0] for column in FACT_SCHEMA.split(", ")]
FACT_KEY = ["trip_key", "trip_date"]
#: Columns a merge overwrites on a match; all others keep their first value.
FACT_UPDATE_COLUMNS = [
    "passenger_count", "trip_distance", "fare_amount", "extra_amount", "mta_tax", "tip_amount",
    "tolls_amount", "improvement_surcharge", "total_amount", "trip_duration_minutes",
    "tip_percentage", "average_speed_mph", "load_timestamp", "batch_id", "data_quality_score",
]
#: The column that names a batch: the UTC date its rows landed.
BATCH = "landing_date"
#: What a report tells of a fact row before and after.
REPORTED = ["batch_id", "tip_amount", "total_amount"]

#: Fact rows hold long hashed keys, which Snappy leaves as long as they are.
CODEC = "zstd"
#: These keys hardly repeat, so a dictionary of them costs time and saves nothing.
FACT_FILES = {"compression": CODEC, **{f"parquet.enable.dictionary#{c}": "false" for c in ("trip_key", "trip_id")}}

LOG_SCHEMA = "event int, landing_date date, state string, digest string"
MERGED, REFUSED, WITHDRAWN = "merged", "refused", "withdrawn"


def rows_landed_on(feed: DataFrame, days: Iterable[date]) -> DataFrame:
    """Feed rows of some landing days.  The first and last bound the scan itself."""
    days = sorted(days)
    if not days:
        return feed.where("false")
    start = datetime.combine(days[0], time(), timezone.utc)
    end = datetime.combine(days[-1] + timedelta(1), time(), timezone.utc)
    return feed.where((F.col("ingested_at") >= F.lit(start)) & (F.col("ingested_at") < F.lit(end)) & landing_date().isin(days))


def day_digests(feed: DataFrame, manifests: DataFrame) -> dict[date, str]:
    """A digest of each landing day's rows that ignores their order (one entry a day).

    It also changes when a payload's manifest turns successful or not."""
    named = manifests.where(succeeded(F.col("status"))).select(F.col("payload_uri").alias("source_file"), F.lit(True).alias("_ok")).distinct()
    row = F.xxhash64(*feed.columns, F.col("_ok").isNotNull())
    # summed by halves, as the whole sum would exceed a long
    halves = [F.sum(F.shiftright(row, 32)).alias("high"), F.sum(row.bitwiseAND(F.lit(0xFFFFFFFF))).alias("low")]
    found = feed.join(named, "source_file", "left").groupBy(landing_date().alias(BATCH)).agg(F.count("*").alias("n"), *halves)
    return {r[BATCH]: f"{r.n}:{(r.high << 32) + r.low}" for r in found.collect()}


def write_fact(fact: DataFrame, path: str) -> None:
    """Store the fact by ``trip_date``, replacing only the dates present.

    Rows are range-partitioned on (trip_date, trip_key): each writer task
    holds a contiguous run of days, so the file count stays near the task
    count plus the day count, and a large day is split over several tasks.
    """
    n = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        fact.repartitionByRange(n, "trip_date", "trip_key").sortWithinPartitions("trip_date")
        .write.mode("overwrite")
        .options(**FACT_FILES)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("trip_date")
        .parquet(path)
    )


def _images(rows: DataFrame, prefix: str) -> DataFrame:
    return rows.select(*FACT_KEY, F.lit(True).alias(f"_{prefix}"), *[F.col(c).alias(f"{prefix}_{c}") for c in REPORTED])


@dataclass
class FactTable:
    """A stored fact table; ``root`` is its folder."""

    spark: SparkSession
    root: str

    @property
    def fact_path(self) -> str:
        return f"{self.root}/fact"

    def rows(self) -> DataFrame:
        """The fact rows."""
        if not path_exists(self.spark, self.fact_path):
            return self.spark.createDataFrame([], FACT_SCHEMA)
        return self.spark.read.schema(FACT_SCHEMA).parquet(self.fact_path).select(*FACT_COLUMNS)

    def _delivered(self) -> DataFrame:
        """What each landing day delivered, withdrawn days included."""
        schema = f"{FACT_SCHEMA}, {BATCH} date"
        if not path_exists(self.spark, f"{self.root}/deliveries"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/deliveries")

    def log(self) -> dict[date, tuple[str, str]]:
        """State and digest of each landing day (one entry a day)."""
        if not path_exists(self.spark, f"{self.root}/log"):
            return {}
        events = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/log")
        last = events.groupBy(BATCH).agg(F.max(F.struct("event", "state", "digest")).alias("e"))
        return {r[BATCH]: (r.e.state, r.e.digest) for r in last.collect()}

    def note(self, state: str, digests: dict[date, str]) -> None:
        """Logs the state of some landing days."""
        events = 0
        if path_exists(self.spark, f"{self.root}/log"):
            events = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/log").agg(F.max("event")).first()[0] or 0
        rows = [(events + 1, day, state, digest) for day, digest in digests.items()]
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/log")

    def pending(self, digests: dict[date, str]) -> dict[date, str]:
        """The days that the table lacks or has with other rows.  Refused and withdrawn days
        stay out until their rows change."""
        log = self.log()
        return {day: digest for day, digest in digests.items() if log.get(day, ("", None))[1] != digest}

    def deliveries(self) -> DataFrame:
        """The fact rows as each merged day delivered them, with ``landing_date``."""
        merged = [day for day, (state, _) in self.log().items() if state == MERGED]
        return self._delivered().where(F.col(BATCH).isin(merged))

    def last_day(self, before: date | None = None) -> date | None:
        """The latest merged day that delivered trips."""
        rows = self.deliveries()
        return (rows if before is None else rows.where(F.col(BATCH) < F.lit(before))).agg(F.max(BATCH)).first()[0]

    def touched_by(self, *days: date) -> list[date]:
        """The trip dates that some landing days delivered trips for."""
        return [r[0] for r in self._delivered().where(F.col(BATCH).isin(list(days))).select("trip_date").distinct().collect()]

    def merge(self, batches: DataFrame, digests: dict[date, str], *, report: bool = False) -> None:
        """Merges the fact rows of one or more landing days.

        ``digests`` names the days; one without rows delivers nothing, and rows it
        delivered earlier are replaced.  A day may hold each key once.  A day's rows should
        lie in few partitions, as each writes a file for it.  ``report`` keeps what a
        single day changes."""
        days = list(digests)
        merged = [day for day, (state, _) in self.log().items() if state == MERGED]
        again = set(days) & set(merged)
        if again:  # what these days delivered before must outlast a refusal
            assert_unique_keys(batches, FACT_KEY, BATCH)
        before = set(self.touched_by(*again))
        batches = batches.select(BATCH, *FACT_COLUMNS)
        arrived = {r[0] for r in batches.select(BATCH).distinct().collect()}
        (batches.sortWithinPartitions(BATCH, "trip_date").write.mode("overwrite").options(**FACT_FILES)
         .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(f"{self.root}/deliveries"))
        batches = self._delivered().where(F.col(BATCH).isin(list(arrived))).select(BATCH, *FACT_COLUMNS)
        if not again:  # stored keys needn't be hashed anew; days that aren't in the log yet don't count
            assert_unique_keys(batches, FACT_KEY, BATCH)
        touched = before | {r[0] for r in batches.select("trip_date").distinct().collect()}
        stored = self.rows().where(F.col("trip_date").isin(list(touched)))
        if not merged or min(days) > max(merged):
            rows, target = batches, stored
        else:  # a day comes late or again: earlier and later ones decide with it
            rows, target = self._deliveries_of(touched, (set(merged) - set(days)) | arrived), None
        if report:
            [(day, digest)] = digests.items()
            path = self._report_path(day, digest)
            if not path_exists(self.spark, f"{path}/_SUCCESS"):  # else left by a load that stopped half-way
                shown = [*FACT_KEY, *REPORTED]
                after = replay_upserts(rows.select(BATCH, *shown), FACT_KEY, BATCH, REPORTED, target=None if target is None else target.select(*shown))
                self._day_changes(batches, stored, after).write.mode("overwrite").parquet(path)
        keys = batches.select(BATCH, *FACT_KEY).unionByName(stored.select(F.lit(None).cast("date").alias(BATCH), *FACT_KEY))
        first = (keys.groupBy(*FACT_KEY).agg(F.min(BATCH).alias(BATCH), F.count_if(F.col(BATCH).isNull()).alias("_stored"))
                 .where("_stored = 0").groupBy(BATCH).agg(F.count("*").alias("rows_inserted")))
        audit = batches.groupBy(BATCH).agg(F.count("*").alias("rows_read")).join(first, BATCH, "left").na.fill(0)
        (audit.withColumn("rows_updated", F.col("rows_read") - F.col("rows_inserted")).coalesce(1).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(f"{self.root}/audit"))
        dates = rows.select("trip_date")
        sizes = sizes_of(dates if target is None else dates.unionByName(target.select("trip_date")), "trip_date")
        left = set(sizes) | (set() if target is None else touched)
        by_date = replay_upserts(rows, FACT_KEY[::-1], BATCH, FACT_UPDATE_COLUMNS, target=target, sizes=sizes)
        # new files take the old ones' place once all are written, so the dates can be read meanwhile
        (by_date.write.mode("overwrite").options(**FACT_FILES).option("partitionOverwriteMode", "dynamic").partitionBy("trip_date").parquet(self.fact_path))
        for day in touched - left:
            empty_partition(by_date, self.fact_path, "trip_date", day)
        for day in again - arrived:
            empty_partition(batches, f"{self.root}/deliveries", BATCH, day)
        self.note(MERGED, digests)

    def withdraw(self, day: date | None) -> DataFrame:
        """Takes a landing day back, as if it had never arrived, and reports the fact rows
        that are removed or altered.  Withdrawing it again changes and reports nothing."""
        state, digest = self.log().get(day, ("", ""))
        touched = set(self.touched_by(day)) if state == MERGED else set()
        before = self.rows().where(F.col("trip_date").isin(list(touched)))
        others = {d for d, (s, _) in self.log().items() if s == MERGED and d != day}
        after = self._stage(replay_upserts(self._deliveries_of(touched, others), FACT_KEY, BATCH, FACT_UPDATE_COLUMNS))
        value = F.struct(*[c for c in FACT_COLUMNS if c not in FACT_KEY])
        same = before.select(*FACT_KEY, value.alias("a")).join(after.select(*FACT_KEY, value.alias("b")), FACT_KEY).where(F.col("a").eqNullSafe(F.col("b")))
        changed = _images(before, "old").join(same, FACT_KEY, "left_anti").join(_images(after, "new"), FACT_KEY, "left")
        path = run_folder(self.spark, "withdrawal")
        changed.select(
            *FACT_KEY, F.when(F.col("_new"), "altered").otherwise("removed").alias("change"),
            *[f"old_{c}" for c in REPORTED], *[f"new_{c}" for c in REPORTED],
        ).write.parquet(path)
        self._replace(after, touched)
        if touched:
            self.note(WITHDRAWN, {day: digest})
        return self.spark.read.parquet(path)

    def day_report(self, day: date | None) -> DataFrame:
        """What merging a landing day changed: a row for each of its trips.

        Days that went in with a backlog have no stored report; theirs is worked out from
        what the days up to then delivered."""
        path = self._report_path(day, self.log()[day][1]) if day else ""
        if path and path_exists(self.spark, f"{path}/_SUCCESS"):
            return self.spark.read.parquet(path)
        rows = self.deliveries()
        batch = rows.where(F.col(BATCH) == F.lit(day))
        rows = rows.where(F.col("trip_date").isin(self.touched_by(*filter(None, [day]))))
        as_of = lambda until: replay_upserts(rows.where(until), FACT_KEY, BATCH, FACT_UPDATE_COLUMNS)
        return self._day_changes(batch, as_of(F.col(BATCH) < F.lit(day)), as_of(F.col(BATCH) <= F.lit(day)))

    def copy(self, root: str) -> FactTable:
        """An independent copy of the table in another folder."""
        write_fact(self.rows(), f"{root}/fact")
        self._delivered().repartitionByRange(BATCH, "trip_date").write.partitionBy(BATCH).parquet(f"{root}/deliveries")
        self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/log").write.parquet(f"{root}/log")
        return FactTable(self.spark, root)

    def _report_path(self, day: date, digest: str) -> str:
        return f"{self.root}/reports/{day:%Y%m%d}-{digest.replace(':', '-')}"

    @staticmethod
    def _day_changes(batch: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
        both = batch.select(*FACT_KEY).join(_images(after, "new"), FACT_KEY).join(_images(before, "old"), FACT_KEY, "left")
        return both.select(*FACT_KEY, F.when(F.col("_old"), "updated").otherwise("inserted").alias("change"),
                           "old_batch_id", "old_tip_amount", "old_total_amount", "new_tip_amount", "new_total_amount")

    def _deliveries_of(self, touched: set, days: set) -> DataFrame:
        """What some landing days delivered for some trip dates."""
        return self._delivered().where(F.col(BATCH).isin(list(days)) & F.col("trip_date").isin(list(touched)))

    def _stage(self, rows: DataFrame) -> DataFrame:
        # dates can't be overwritten while they are read
        path = run_folder(self.spark, "merge-stage")
        rows.select(*FACT_COLUMNS).write.parquet(path)
        return self.spark.read.parquet(path)

    def _replace(self, rows: DataFrame, touched: set) -> None:
        """Puts stored rows in place of the touched dates; a date left without rows keeps an empty file."""
        write_fact(rows, self.fact_path)
        for day in touched - {r[0] for r in rows.select("trip_date").distinct().collect()}:
            empty_partition(rows, self.fact_path, "trip_date", day)
