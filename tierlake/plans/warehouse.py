"""Silver to gold: the star schema's dimensions and the trip fact.

Dimensions are small and bounded (a fixed zone list, a few vendors, two code
lists, a calendar); the customer dimension grows with the riders and is
joined without a broadcast hint, so the planner picks a shuffle join unless
its measured size fits the broadcast threshold.

Fact loads run per landing date.  Each batch is refined on its own rows,
mapped to fact rows and merged into the stored table
(:mod:`tierlake.plans.fact_table`), which only reads the days it lacks.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierlake.functions import date_key, key_time_text, md5_key
from tierlake.operators import dimensions as dims
from tierlake.operators.dealing import sizes_of
from tierlake.operators.quality import TRIP_RULES, quality_score
from tierlake.plans.fact_table import BATCH, FACT_COLUMNS, FACT_KEY, FactTable, day_digests, rows_landed_on, write_fact
from tierlake.plans.trips import DROPOFF, PICKUP, landing_date, refine, successful_feed
from tierlake.session import configure, input_version, lake_folder, path_exists, run_folder
from tierlake.tables import FEED_COLUMNS, read_table

MONEY = T.DecimalType(38, 9)

#: Time of the one-off location load and of the full fact load.
LOCATION_LOAD_TS = "2024-01-01 00:00:00"
FULL_LOAD_TS = "2024-07-01 00:00:00"

#: Payment types: (id, name, electronic).  -1 is the unknown member.
PAYMENT_TYPES = [
    (1, "Credit card", True),
    (2, "Cash", False),
    (3, "No charge", False),
    (4, "Dispute", False),
    (5, "Unknown", False),
    (6, "Voided trip", False),
    (-1, "Unknown / Unspecified", False),
]

#: Rate codes: (id, name, description).  -1 is the unknown member.
RATE_CODES = [
    (1, "Standard rate", "Standard meter rate"),
    (2, "JFK", "JFK Airport flat rate"),
    (3, "Newark", "Newark Airport rate"),
    (4, "Nassau or Westchester", "Out of town rate"),
    (5, "Negotiated fare", "Negotiated rate"),
    (6, "Group ride", "Group ride flat rate"),
    (-1, "Unknown Rate", "Unspecified rate code"),
]

#: Unknown members, key -1, one per dimension: (table, label, row values).
UNKNOWN_LABELS = {
    "dim_date": "Unknown",
    "dim_vendor": "Unknown Vendor",
    "dim_payment_type": "Unknown / Unspecified",
    "dim_rate_code": "Unknown Rate",
    "dim_location": "Unknown",
    "dim_customer": "CUST_UNKNOWN",
}

HISTORY = [
    T.StructField("effective_from", T.TimestampType()),
    T.StructField("effective_to", T.TimestampType()),
    T.StructField("is_current", T.BooleanType()),
]


def _ts(text: str) -> Column:
    return F.to_timestamp(F.lit(text))


# --------------------------------------------------------------------------- dimensions


def vendor_dimension(fleet: DataFrame) -> DataFrame:
    """Type-2 vendor history from the monthly master snapshots.  The first
    version keeps the vendor id as its key; later ones get a hashed key."""
    hist = dims.scd2_from_snapshots(
        fleet, "vendor_id", ["vendor_name", "contact_email", "service_tier"], "snapshot_ts"
    )
    key = F.when(F.col("_first"), F.col("vendor_id")).otherwise(
        dims.version_key(F.col("vendor_id"), F.col("effective_from"))
    )
    return hist.select(
        key.cast("bigint").alias("vendor_key"),
        F.col("vendor_id").cast("bigint").alias("vendor_id"),
        "vendor_name", "contact_email", "service_tier", "effective_from", "effective_to", "is_current",
    )


def payment_type_dimension(spark: SparkSession, load_ts: str = LOCATION_LOAD_TS) -> DataFrame:
    rows = spark.createDataFrame(
        PAYMENT_TYPES, "payment_type_id bigint, payment_type_name string, is_electronic boolean"
    )
    return rows.select(
        F.col("payment_type_id").alias("payment_type_key"), "payment_type_id", "payment_type_name",
        "is_electronic", _ts(load_ts).alias("effective_from"),
        F.lit(None).cast("timestamp").alias("effective_to"), F.lit(True).alias("is_current"),
    )


def rate_code_dimension(spark: SparkSession, load_ts: str = LOCATION_LOAD_TS) -> DataFrame:
    rows = spark.createDataFrame(RATE_CODES, "rate_code_id bigint, rate_code_name string, description string")
    return rows.select(
        F.col("rate_code_id").alias("rate_code_key"), "rate_code_id", "rate_code_name", "description",
        _ts(load_ts).alias("effective_from"),
        F.lit(None).cast("timestamp").alias("effective_to"), F.lit(True).alias("is_current"),
    )


LOCATION_ATTRIBUTES = ["borough", "zone", "service_zone", "latitude", "longitude"]
LOCATION_COLUMNS = ["location_key", "location_id", *LOCATION_ATTRIBUTES, "effective_from", "effective_to", "is_current"]


def empty_location_dimension(spark: SparkSession) -> DataFrame:
    schema = T.StructType([
        T.StructField("location_key", T.LongType()), T.StructField("location_id", T.LongType()),
        T.StructField("borough", T.StringType()), T.StructField("zone", T.StringType()),
        T.StructField("service_zone", T.StringType()), T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()), *HISTORY,
    ])
    return spark.createDataFrame([], schema)


def location_dimension(spark: SparkSession, zones: DataFrame, load_ts: str = LOCATION_LOAD_TS,
                       existing: DataFrame | None = None) -> DataFrame:
    """Type-2 load of the zone lookup.  The first version of a zone keeps its
    id as key; a later version gets a hashed key."""
    current = existing if existing is not None else empty_location_dimension(spark)
    return dims.scd2_merge(
        current,
        zones.select(F.col("location_id").cast("bigint").alias("location_id"), *LOCATION_ATTRIBUTES),
        ["location_id"],
        LOCATION_ATTRIBUTES,
        _ts(load_ts),
        surrogate=lambda df: F.when(F.col("_new"), F.col("location_id")).otherwise(
            dims.version_key(F.col("location_id"), F.col("effective_from"))
        ),
        surrogate_column="location_key",
    ).select(*LOCATION_COLUMNS)


CUSTOMER_ATTRIBUTES = ["First_Name", "Last_Name", "Email", "Customer_Segment"]


def customer_history(riders: DataFrame) -> DataFrame:
    """Rider versions as type-2 history with source keys and start times."""
    hist = dims.scd2_effective_dated(
        riders.select("SK_Customer_Id", "NK_Customer_Number", *CUSTOMER_ATTRIBUTES, "Effective_Start_Date"),
        "NK_Customer_Number",
        CUSTOMER_ATTRIBUTES,
        "Effective_Start_Date",
        ["Effective_Start_Date", "SK_Customer_Id"],
    )
    return hist.select(
        "SK_Customer_Id", "NK_Customer_Number", *CUSTOMER_ATTRIBUTES, "Effective_Start_Date",
        F.col("_end").alias("Effective_End_Date"), F.col("_end").isNull().alias("Is_Current_Flag"),
    )


def customers_as_of(history: DataFrame, as_of: str) -> DataFrame:
    """The rider versions in force at a UTC time: at most one per rider.

    A version holds from its start up to, not including, its end; one replaced at its
    own start was never in force."""
    at = F.lit(as_of).cast("timestamp")
    ends = F.col("Effective_End_Date")
    return history.where((F.col("Effective_Start_Date") <= at) & (ends.isNull() | (ends > at))).drop("Is_Current_Flag")


def customer_dimension(riders: DataFrame) -> DataFrame:
    """The star's customer dimension: one row per rider version, keyed by a
    hash of the source surrogate."""
    h = customer_history(riders)
    return h.select(
        dims.hashed_key(F.col("SK_Customer_Id")).alias("customer_key"),
        F.col("NK_Customer_Number").alias("customer_id"),
        F.col("First_Name").alias("first_name"), F.col("Last_Name").alias("last_name"),
        F.col("Email").alias("email"), F.col("Customer_Segment").alias("customer_segment"),
        F.col("Effective_Start_Date").alias("effective_from"),
        F.col("Effective_End_Date").alias("effective_to"),
        F.col("Is_Current_Flag").alias("is_current"),
    )


def unknown_members(spark: SparkSession) -> dict[str, DataFrame]:
    """The -1 row of every dimension, in each dimension's schema."""
    t0 = _ts("1900-01-01 00:00:00")
    none_ts = F.lit(None).cast("timestamp")
    one = spark.range(1)
    return {
        "dim_date": one.select(
            F.lit(-1).cast("bigint").alias("date_key"), F.to_date(F.lit("1900-01-01")).alias("full_date"),
            F.lit(-1).cast("bigint").alias("day_of_week"), F.lit("Unknown").alias("day_name"),
            F.lit(-1).cast("bigint").alias("day_of_month"), F.lit(-1).cast("bigint").alias("day_of_year"),
            F.lit(-1).cast("bigint").alias("week_of_year"), F.lit(-1).cast("bigint").alias("month"),
            F.lit("Unknown").alias("month_name"), F.lit(-1).cast("bigint").alias("quarter"),
            F.lit(-1).cast("bigint").alias("year"), F.lit(False).alias("is_weekend"), F.lit(False).alias("is_holiday"),
        ),
        "dim_vendor": one.select(
            F.lit(-1).cast("bigint").alias("vendor_key"), F.lit(-1).cast("bigint").alias("vendor_id"),
            F.lit("Unknown Vendor").alias("vendor_name"), F.lit("n/a").alias("contact_email"),
            F.lit("Bronze").alias("service_tier"), t0.alias("effective_from"), none_ts.alias("effective_to"),
            F.lit(True).alias("is_current"),
        ),
        "dim_payment_type": one.select(
            F.lit(-1).cast("bigint").alias("payment_type_key"), F.lit(-1).cast("bigint").alias("payment_type_id"),
            F.lit("Unknown / Unspecified").alias("payment_type_name"), F.lit(False).alias("is_electronic"),
            t0.alias("effective_from"), none_ts.alias("effective_to"), F.lit(True).alias("is_current"),
        ),
        "dim_rate_code": one.select(
            F.lit(-1).cast("bigint").alias("rate_code_key"), F.lit(-1).cast("bigint").alias("rate_code_id"),
            F.lit("Unknown Rate").alias("rate_code_name"), F.lit("Unspecified rate code").alias("description"),
            t0.alias("effective_from"), none_ts.alias("effective_to"), F.lit(True).alias("is_current"),
        ),
        "dim_location": one.select(
            F.lit(-1).cast("bigint").alias("location_key"), F.lit(-1).cast("bigint").alias("location_id"),
            F.lit("Unknown").alias("borough"), F.lit("Unknown Zone").alias("zone"),
            F.lit("Unknown").alias("service_zone"), F.lit(0.0).alias("latitude"), F.lit(0.0).alias("longitude"),
            t0.alias("effective_from"), none_ts.alias("effective_to"), F.lit(True).alias("is_current"),
        ),
        "dim_customer": one.select(
            F.lit(-1).cast("bigint").alias("customer_key"), F.lit("CUST_UNKNOWN").alias("customer_id"),
            F.lit("Guest").alias("first_name"), F.lit("Rider").alias("last_name"),
            F.lit(None).cast("string").alias("email"), F.lit("Standard").alias("customer_segment"),
            t0.alias("effective_from"), none_ts.alias("effective_to"), F.lit(True).alias("is_current"),
        ),
    }


KEY_OF = {
    "dim_date": "date_key", "dim_vendor": "vendor_key", "dim_payment_type": "payment_type_key",
    "dim_rate_code": "rate_code_key", "dim_location": "location_key", "dim_customer": "customer_key",
}


@dataclass
class Dimensions:
    date: DataFrame
    vendor: DataFrame
    payment_type: DataFrame
    rate_code: DataFrame
    location: DataFrame
    customer: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "dim_date": self.date, "dim_vendor": self.vendor, "dim_payment_type": self.payment_type,
            "dim_rate_code": self.rate_code, "dim_location": self.location, "dim_customer": self.customer,
        }


def seed_unknown(spark: SparkSession, tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Insert each dimension's -1 member where absent.  Returns the seeded
    dimensions and one report row per dimension."""
    members = unknown_members(spark)
    seeded, reports = {}, None
    for name, dim in tables.items():
        new, flagged = dims.insert_missing(dim, members[name], KEY_OF[name])
        seeded[name] = new
        rep = flagged.select(
            F.lit(name).alias("table_name"), F.col(KEY_OF[name]).cast("bigint").alias("member_key"),
            F.lit(UNKNOWN_LABELS[name]).alias("label"), "inserted",
        )
        reports = rep if reports is None else reports.unionByName(rep)
    return seeded, reports


def trip_dates(silver: DataFrame) -> DataFrame:
    """Distinct UTC pickup and dropoff dates of silver trips (aggregated map-side)."""
    return (
        silver.select(F.explode(F.array(F.to_date(PICKUP), F.to_date(DROPOFF))).alias("full_date"))
        .filter(F.col("full_date").isNotNull())
        .distinct()
    )


def build_dimensions(spark: SparkSession, data_dir: str, silver: DataFrame) -> Dimensions:
    """All six dimensions with their unknown members."""
    tables = {
        "dim_date": dims.date_dimension(spark, trip_dates(silver)),
        "dim_vendor": vendor_dimension(read_table(spark, data_dir, "fleet_operators")),
        "dim_payment_type": payment_type_dimension(spark),
        "dim_rate_code": rate_code_dimension(spark),
        "dim_location": location_dimension(spark, read_table(spark, data_dir, "taxi_zones")),
        "dim_customer": customer_dimension(read_table(spark, data_dir, "rider_snapshots")),
    }
    seeded, _ = seed_unknown(spark, tables)
    return Dimensions(
        seeded["dim_date"], seeded["dim_vendor"], seeded["dim_payment_type"], seeded["dim_rate_code"],
        seeded["dim_location"], seeded["dim_customer"],
    )


# --------------------------------------------------------------------------- fact rows


def with_customer_key(trips: DataFrame, d: Dimensions) -> DataFrame:
    """Adds the key of each trip's current rider version, NULL when unmatched."""
    # a rider has one current version; grouped, the planner knows it, and skips the join where only trips are counted
    cust = d.customer.filter("is_current").groupBy(F.col("customer_id").alias("_c_id")).agg(F.max("customer_key").alias("customer_key"))
    return trips.join(cust, F.col("customer_id") == F.col("_c_id"), "left").drop("_c_id")


def to_fact_rows(silver: DataFrame, d: Dimensions, lineage: dict[str, Column]) -> DataFrame:
    """Map silver trips to fact rows: hashed keys, dimension keys from current
    rows (-1 when unmatched), decimal money and the given lineage columns.

    The vendor, payment, rate and location dimensions are bounded lookups
    (a fixed zone list, a handful of vendors, two code lists) and are
    broadcast; the customer dimension grows with the riders and is left to
    the planner's size check, unless ``silver`` already has the customer keys.
    """
    if "customer_key" not in silver.columns:
        silver = with_customer_key(silver, d)
    pu, do = F.col(PICKUP), F.col(DROPOFF)
    base = silver.withColumns({
        "_trip_key": md5_key(F.col("VendorID"), key_time_text(pu), F.col("PULocationID"), F.col("DOLocationID")),
        "_trip_id": F.coalesce(F.col("Trip_Id"), F.md5(F.concat(F.col("VendorID").cast("string"), key_time_text(pu)))),
    })
    vend = d.vendor.filter("is_current").select(F.col("vendor_id").alias("_v_id"), F.col("vendor_key").alias("_v_key"))
    pay = d.payment_type.filter("is_current").select(
        F.col("payment_type_id").alias("_p_id"), F.col("payment_type_key").alias("_p_key"))
    rate = d.rate_code.filter("is_current").select(F.col("rate_code_id").alias("_r_id"), F.col("rate_code_key").alias("_r_key"))
    loc = d.location.filter("is_current").select("location_id", "location_key")
    pul = loc.select(F.col("location_id").alias("_pu_id"), F.col("location_key").alias("_pu_key"))
    dol = loc.select(F.col("location_id").alias("_do_id"), F.col("location_key").alias("_do_key"))
    j = (
        base.join(F.broadcast(vend), F.col("VendorID").cast("bigint") == F.col("_v_id"), "left")
        .join(F.broadcast(pay), F.col("payment_type").cast("bigint") == F.col("_p_id"), "left")
        .join(F.broadcast(rate), F.col("RatecodeID").cast("bigint") == F.col("_r_id"), "left")
        .join(F.broadcast(pul), F.col("PULocationID").cast("bigint") == F.col("_pu_id"), "left")
        .join(F.broadcast(dol), F.col("DOLocationID").cast("bigint") == F.col("_do_id"), "left")
    )
    unknown = F.lit(-1).cast("bigint")
    money = {c: F.col(c).cast(MONEY) for c in
             ["fare_amount", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount"]}
    cols = {
        "trip_key": F.col("_trip_key"),
        "trip_id": F.col("_trip_id"),
        "vendor_key": F.coalesce(F.col("_v_key"), unknown),
        "payment_type_key": F.coalesce(F.col("_p_key"), unknown),
        "rate_code_key": F.coalesce(F.col("_r_key"), unknown),
        "pickup_location_key": F.coalesce(F.col("_pu_key"), unknown),
        "dropoff_location_key": F.coalesce(F.col("_do_key"), unknown),
        "customer_key": F.coalesce(F.col("customer_key"), unknown),
        "pickup_date_key": F.coalesce(date_key(F.to_date(pu)), unknown),
        "dropoff_date_key": F.coalesce(date_key(F.to_date(do)), unknown),
        "trip_date": F.to_date(pu),
        "pickup_datetime": pu,
        "dropoff_datetime": do,
        "passenger_count": F.col("passenger_count").cast("bigint"),
        "trip_distance": F.col("trip_distance"),
        "extra_amount": F.col("extra").cast(MONEY),
        **money,
        "trip_duration_minutes": F.col("trip_duration_minutes"),
        "tip_percentage": F.col("tip_percentage"),
        "average_speed_mph": F.col("average_speed_mph"),
        "weekend_flag": F.col("weekend_flag"),
        "peak_hour_flag": F.col("peak_hour_flag"),
        **lineage,
    }
    extra = [c for c in silver.columns if c not in FEED_COLUMNS and c not in
             ("pickup_hour", "pickup_day", "pickup_month", "trip_duration_minutes", "tip_percentage",
              "average_speed_mph", "weekend_flag", "peak_hour_flag", "customer_key")]
    return j.select(*[F.col(c) for c in extra], *[cols[c].alias(c) for c in FACT_COLUMNS])


# --------------------------------------------------------------------------- batches


def batch_scores(rows: DataFrame) -> DataFrame:
    """Quality score of each landing date's rows, over all their columns."""
    per_day = rows if BATCH in rows.columns else rows.withColumn(BATCH, landing_date())
    return quality_score(per_day, TRIP_RULES, group_by=[BATCH]).select(BATCH, "overall_score")


def stored_scores(rows: DataFrame, folder: str) -> DataFrame:
    """The scores of :func:`batch_scores`, worked out once and kept in a folder."""
    batch_scores(rows).write.parquet(f"{folder}/raw_scores")
    return rows.sparkSession.read.parquet(f"{folder}/raw_scores")


def batch_silver(feed: DataFrame, manifests: DataFrame) -> DataFrame:
    """Silver rows of every landing-date batch, each refined on its own rows."""
    ok = successful_feed(feed, manifests).withColumn(BATCH, landing_date())
    sizes = sizes_of(feed.select(landing_date().alias(BATCH)), BATCH)
    return refine(ok, batch_keys=[BATCH], keep=[c for c in feed.columns if c not in FEED_COLUMNS], sizes=sizes)


def stored_batches(feed: DataFrame, manifests: DataFrame, d: Dimensions, path: str) -> DataFrame:
    """Stores the silver rows of landing-date batches with their customer keys.

    The keys are looked up first, as the cleaning brings each date's rows together, where
    they are narrow.  The wider fact rows can then be written by landing date as they are read."""
    batch_silver(with_customer_key(feed, d), manifests).write.parquet(path)
    return feed.sparkSession.read.parquet(path)


def batch_fact_rows(silver: DataFrame, d: Dimensions, scores: DataFrame) -> DataFrame:
    """Fact rows of landing-date batches, with ``landing_date`` kept as the batch order.

    ``silver`` should be stored, as it is read twice; ``scores`` rate the dates' raw rows."""
    loaded_at = silver.groupBy(BATCH).agg(F.max("ingested_at").alias("_load_ts"))
    # One row per landing date on both sides: bounded by the calendar.
    rated = silver.join(F.broadcast(loaded_at), BATCH).join(F.broadcast(scores), BATCH, "left")
    lineage = {
        "load_timestamp": F.col("_load_ts"),
        "batch_id": F.date_format(F.col(BATCH), "yyyyMMdd"),
        "source_execution_id": F.lit(None).cast("string"),
        "source_manifest": F.lit(None).cast("string"),
        "data_quality_score": F.col("overall_score").cast("double"),
    }
    return to_fact_rows(rated, d, lineage).drop("overall_score", "_load_ts")


def load_audit(feed: DataFrame, batches: DataFrame) -> DataFrame:
    """Per batch: raw rows landed, silver rows read, keys inserted (new to the
    fact table at that point), keys updated and rows rejected."""
    raw = feed.groupBy(landing_date().alias(BATCH)).agg(F.count(F.lit(1)).alias("raw_rows"))
    read = batches.groupBy(BATCH).agg(F.count(F.lit(1)).alias("rows_read"))
    first = batches.groupBy(*FACT_KEY).agg(F.min(BATCH).alias(BATCH)).groupBy(BATCH).agg(
        F.count(F.lit(1)).alias("rows_inserted"))
    out = raw.join(read, BATCH, "left").join(first, BATCH, "left").na.fill(0, ["rows_read", "rows_inserted"])
    return out.select(
        F.date_format(BATCH, "yyyyMMdd").alias("batch_id"),
        F.col("raw_rows").cast("bigint").alias("raw_rows"),
        F.col("rows_read").cast("bigint").alias("rows_read"),
        F.col("rows_inserted").cast("bigint").alias("rows_inserted"),
        (F.col("rows_read") - F.col("rows_inserted")).cast("bigint").alias("rows_updated"),
        (F.col("raw_rows") - F.col("rows_read")).cast("bigint").alias("rows_rejected"),
    ).orderBy("batch_id")


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*FACT_COLUMNS)


@dataclass
class Warehouse:
    """A built star: stored fact and dimension tables under one folder."""

    root: str
    fact_path: str
    dims: Dimensions

    def fact(self, spark: SparkSession) -> DataFrame:
        return read_fact(spark, self.fact_path)


def store_dimensions(spark: SparkSession, d: Dimensions, root: str) -> Dimensions:
    """Write every dimension and read it back, cutting the lineage."""
    out = {}
    for name, df in d.as_dict().items():
        df.write.mode("overwrite").parquet(f"{root}/{name}")
        out[name] = spark.read.parquet(f"{root}/{name}")
    return Dimensions(out["dim_date"], out["dim_vendor"], out["dim_payment_type"], out["dim_rate_code"],
                      out["dim_location"], out["dim_customer"])


#: Tables that the dimensions are made from; fact rows hold keys that refer to them.
MASTER_TABLES = ["taxi_zones", "fleet_operators", "rider_snapshots"]
#: The input tables that the star is made from.
STAR_INPUTS = ["trip_feed", "feed_manifests", *MASTER_TABLES]


def master_dimensions(spark: SparkSession, data_dir: str) -> Dimensions:
    """The stored dimensions of the present master tables; built if those have changed.

    The calendar among them covers the default years; :func:`open_warehouse` adds trip dates."""
    root = lake_folder(spark, data_dir, f"dimensions-{input_version(spark, data_dir, MASTER_TABLES)}")
    names = ["dim_date", "dim_vendor", "dim_payment_type", "dim_rate_code", "dim_location", "dim_customer"]
    if not path_exists(spark, f"{root}/{names[-1]}/_SUCCESS"):
        no_trips = spark.createDataFrame([], f"{PICKUP} timestamp, {DROPOFF} timestamp")
        store_dimensions(spark, build_dimensions(spark, data_dir, no_trips), root)
    return Dimensions(*[spark.read.parquet(f"{root}/{name}") for name in names])


def merge_new_days(spark: SparkSession, data_dir: str, table: FactTable, upto: date | None = None) -> None:
    """Merges every landing day that the stored fact table lacks, or knows with other rows.

    Only those days' trips are cleaned and mapped.  A single day's changes are reported as
    it is merged; several days go in as one."""
    feed, manifests = read_table(spark, data_dir, "trip_feed"), read_table(spark, data_dir, "feed_manifests")
    digests = {day: digest for day, digest in day_digests(feed, manifests).items() if upto is None or day <= upto}
    pending = table.pending(digests)
    if not pending:
        return
    root = run_folder(spark, "new-days")
    rows = rows_landed_on(feed, pending)
    d = master_dimensions(spark, data_dir)
    silver = stored_batches(rows, manifests, d, f"{root}/silver")
    table.merge(batch_fact_rows(silver, d, stored_scores(rows, root)), pending, report=len(pending) == 1 and not silver.isEmpty())


def open_fact_table(spark: SparkSession, data_dir: str, name: str = "trip-fact") -> FactTable:
    """A stored fact table of a data folder, by name.  Its keys refer to the master tables,
    so it is begun anew when those change."""
    configure(spark)
    return FactTable(spark, lake_folder(spark, data_dir, f"{name}-{input_version(spark, data_dir, MASTER_TABLES)}"))


def with_calendar(d: Dimensions, fact: DataFrame, folder: str) -> Dimensions:
    """The dimensions with a stored calendar that covers all trips."""
    trips = fact.select(F.col("pickup_datetime").alias(PICKUP), F.col("dropoff_datetime").alias(DROPOFF))
    path = f"{folder}/calendar"
    if not path_exists(fact.sparkSession, f"{path}/_SUCCESS"):
        seeded, _ = seed_unknown(fact.sparkSession, {"dim_date": dims.date_dimension(fact.sparkSession, trip_dates(trips))})
        seeded["dim_date"].write.mode("overwrite").parquet(path)
    return replace(d, date=fact.sparkSession.read.parquet(path))


def open_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """The stored star of a data folder, with all landing days merged."""
    table = open_fact_table(spark, data_dir)
    # the calendar is written last: with it, the star is complete for this input
    version = f"{table.root}/{input_version(spark, data_dir, STAR_INPUTS)}"
    if not path_exists(spark, f"{version}/calendar/_SUCCESS"):
        merge_new_days(spark, data_dir, table)
    return Warehouse(table.root, table.fact_path, with_calendar(master_dimensions(spark, data_dir), table.rows(), version))


# --------------------------------------------------------------------------- jobs


def merge_trip_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored trip fact after merging every landing day that it lacked."""
    table = open_fact_table(spark, data_dir)
    merge_new_days(spark, data_dir, table)
    return table.rows()


def load_fact_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """All silver trips appended to the fact in one load (batch 'full')."""
    configure(spark)
    root = run_folder(spark, "fact-full")
    feed = read_table(spark, data_dir, "trip_feed")
    manifests = read_table(spark, data_dir, "feed_manifests")
    silver = refine(successful_feed(feed, manifests))
    d = store_dimensions(spark, build_dimensions(spark, data_dir, silver), root)
    lineage = {
        "load_timestamp": _ts(FULL_LOAD_TS),
        "batch_id": F.lit("full"),
        "source_execution_id": F.lit(None).cast("string"),
        "source_manifest": F.lit(None).cast("string"),
        "data_quality_score": F.lit(None).cast("double"),
    }
    path = f"{root}/fact_taxi_trips"
    write_fact(to_fact_rows(silver, d, lineage), path)
    return read_fact(spark, path)


def load_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, inserted, updated and rejected per fact-load batch."""
    table = open_fact_table(spark, data_dir)
    merge_new_days(spark, data_dir, table)
    return load_audit(read_table(spark, data_dir, "trip_feed"), table.deliveries())


def quality_gated_load(spark: SparkSession, data_dir: str, threshold: float = 70.0) -> DataFrame:
    """Loads the landing dates whose raw rows score at least the threshold into a fact
    table; the others leave it untouched.  Returns the score of each date, whether it
    was loaded, and its silver rows if it was."""
    configure(spark)
    root = run_folder(spark, "gated")
    feed = read_table(spark, data_dir, "trip_feed")
    manifests = read_table(spark, data_dir, "feed_manifests")
    batch_scores(feed).write.parquet(f"{root}/scores")
    scores = spark.read.parquet(f"{root}/scores").withColumn("loaded", F.col("overall_score") >= F.lit(threshold))
    passing = [r[0] for r in scores.where("loaded").select(BATCH).collect()]  # one row a day
    d = master_dimensions(spark, data_dir)
    silver = stored_batches(rows_landed_on(feed, passing), manifests, d, f"{root}/silver")
    if passing:
        batches = batch_fact_rows(silver, d, scores.drop("loaded"))
        FactTable(spark, f"{root}/fact").merge(batches, dict.fromkeys(passing, ""))
    out = scores.join(silver.groupBy(BATCH).agg(F.count(F.lit(1)).alias("_rows")), BATCH, "left")
    return out.select(
        F.date_format(BATCH, "yyyyMMdd").alias("batch_id"),
        F.col("overall_score").alias("score"),
        "loaded",
        F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("rows_loaded"),
    ).orderBy("batch_id")
