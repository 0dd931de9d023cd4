"""Quality runs over the raw trip feed and the migrated tables.

Each job reads its tables, applies operators from
:mod:`tierlake.operators.quality` and returns the report DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierlake.operators import quality as q
from tierlake.session import configure, lake_folder, run_folder
from tierlake.tables import read_table

#: The schema a landed trip feed is expected to have.
EXPECTED_FEED_SCHEMA = T.StructType([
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

EXECUTION_ID = "run-0001"
QUARANTINED_AT = "2024-07-01 00:00:00"
TOP_VALUE_COLUMNS = ["VendorID", "payment_type", "RatecodeID", "PULocationID", "store_and_fwd_flag"]


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_feed")


def run_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip rules over the raw feed, one row per rule with the suite verdict."""
    return q.run_suite(_feed(spark, data_dir), q.TRIP_RULES)


#: What the feed's columns must hold, as a team would keep it in a configuration file.
FEED_CONFIG = {
    "Trip_Id": {"not_null": True, "unique": True},
    "PULocationID": {"not_null": True, "range": (1, 265)},
    "store_and_fwd_flag": {"allowed_values": ["Y", "N"]},
    "tpep_pickup_datetime": {"regex": r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"},
    "total_amount": {"data_type": "double", "expression": "total_amount >= fare_amount"},
}


def configured_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The configured rules over the raw feed, one row per rule."""
    return q.run_configured_suite(_feed(spark, data_dir), FEED_CONFIG)


#: What the migrated trip table must hold.
MIGRATED_TRIPS_CONFIG = {
    "id": {"not_null": True, "unique": True},
    "vendor_id": {"not_null": True, "allowed_values": (1, 2, 6, 7)},
    "dropoff_location_id": {"range": (1, 265)},
    "fare_amount": {"range": (0, None)},
    "extras": {"regex": "^[a-z,]*$"},
    "is_shared": {"data_type": "boolean"},
    "*": {"expression": "total_amount >= fare_amount"},
}


def check_delivery(table: DataFrame, config: Mapping[str, Mapping], baseline: T.StructType) -> tuple[DataFrame, DataFrame]:
    """A delivered table's rule results with the suite's verdict, whether its columns drifted
    from the baseline's and its score; and the drifted columns."""
    rules = q.configured_rules(config)
    drift = q.schema_drift(table.schema, baseline)
    score = q.quality_score(table, rules).select("overall_score")
    results = q.run_suite(table, rules).select(*q.RULE_RESULT_COLUMNS, "suite_passed", "suite_failed_records", F.lit(bool(drift)).alias("drift_detected"))
    return results.crossJoin(score), table.sparkSession.createDataFrame(drift, q.SCHEMA_DRIFT_SCHEMA)  # one score


def run_config_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The configured rules over the migrated trips, with drift from the source table and
    score.  Both reports are stored."""
    root = run_folder(configure(spark), "delivery-check")
    results, drift = check_delivery(read_table(spark, data_dir, "migrated_trips"), MIGRATED_TRIPS_CONFIG, read_table(spark, data_dir, "legacy_trips").schema)
    drift.coalesce(1).write.parquet(f"{root}/drift")
    results.write.parquet(f"{root}/results")
    return spark.read.parquet(f"{root}/results")


def check_reference_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip rows whose pickup zone is not in the zone lookup (NULL fails)."""
    feed = _feed(spark, data_dir)
    zones = read_table(spark, data_dir, "taxi_zones")
    return q.check_reference(feed, "PULocationID", zones, "location_id", rule_name="PULocationID:reference")


TRIP_KEY = ["VendorID", "tpep_pickup_datetime", "PULocationID", "DOLocationID"]


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus copies of the composite trip key in the raw feed."""
    return q.check_unique(_feed(spark, data_dir), TRIP_KEY, "trip_key:unique", ",".join(TRIP_KEY))


def quality_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness, uniqueness, validity, overall score and grade of the feed."""
    return q.quality_score(_feed(spark, data_dir), q.TRIP_RULES)


def profile_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.profile_table(_feed(spark, data_dir), "trip_feed")


def profile_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.profile_columns(_feed(spark, data_dir))


def approx_profile_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.approx_profile_columns(_feed(spark, data_dir))


def top_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.top_values(_feed(spark, data_dir), TOP_VALUE_COLUMNS, k=5)


def failed_row_samples_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.failed_row_samples(_feed(spark, data_dir), q.TRIP_RULES, k=3)


def quarantine_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed row tagged with the rules it fails; valid and quarantined
    rows are written to their own folders and read back together."""
    configure(spark)
    tagged = q.quarantine_split(_feed(spark, data_dir), q.TRIP_RULES, EXECUTION_ID, QUARANTINED_AT)
    root = run_folder(spark, "quarantine")
    write_split(tagged, root)
    valid = spark.read.parquet(f"{root}/valid")
    rejected = spark.read.parquet(f"{root}/quarantine")
    return valid.unionByName(rejected)


def write_split(tagged: DataFrame, root: str) -> None:
    """Write valid rows and quarantined rows (with their tags) separately."""
    tagged.filter(F.size("_failed_rules") == 0).write.mode("overwrite").parquet(f"{root}/valid")
    tagged.filter(F.size("_failed_rules") > 0).write.mode("overwrite").parquet(f"{root}/quarantine")


def schema_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, unexpected and retyped columns of the landed feed (no data read)."""
    feed = _feed(spark, data_dir)
    return spark.createDataFrame(q.schema_check(feed.schema, EXPECTED_FEED_SCHEMA), q.SCHEMA_CHECK_SCHEMA)


def migrated_batch(migrated: DataFrame) -> DataFrame:
    """The migrated trip table as a drift batch: is_shared read as boolean,
    rider_note renamed to note and a source_system column appended."""
    return migrated.withColumn("is_shared", F.col("is_shared").cast("boolean")).withColumnRenamed(
        "rider_note", "note").withColumn("source_system", F.lit("target").cast("string"))


def schema_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema drift of the migrated trip table against the source's schema."""
    legacy = read_table(spark, data_dir, "legacy_trips")
    batch = migrated_batch(read_table(spark, data_dir, "migrated_trips"))
    return spark.createDataFrame(q.schema_drift(batch.schema, legacy.schema), q.SCHEMA_DRIFT_SCHEMA)


def quality_reports(spark: SparkSession, data_dir: str, execution_id: str = EXECUTION_ID) -> DataFrame:
    """Store the run's five reports (rules, profile, drift, score, summary) as
    JSON partitioned by execution id, replacing that id's previous reports;
    returns the summary as read back."""
    configure(spark)
    feed = _feed(spark, data_dir)
    root = lake_folder(spark, data_dir, "quality-reports")
    rules = q.run_suite(feed, q.TRIP_RULES)
    profile = q.profile_columns(feed)
    legacy = read_table(spark, data_dir, "legacy_trips")
    batch = migrated_batch(read_table(spark, data_dir, "migrated_trips"))
    drift = spark.createDataFrame(q.schema_drift(batch.schema, legacy.schema), q.SCHEMA_DRIFT_SCHEMA)
    score = q.quality_score(feed, q.TRIP_RULES)
    for name, df in (("rules", rules), ("profile", profile), ("drift", drift), ("score", score)):
        _write_report(df, f"{root}/{name}", execution_id)
    stored_rules = spark.read.json(f"{root}/rules").filter(F.col("execution_id") == execution_id)
    stored_score = spark.read.json(f"{root}/score").filter(F.col("execution_id") == execution_id)
    summary = stored_rules.agg(
        F.max("total_records").cast("bigint").alias("total_records"),
        F.count(F.lit(1)).cast("int").alias("rules_run"),
        F.count_if(~F.col("passed")).cast("int").alias("rules_failed"),
        F.coalesce(F.min("passed"), F.lit(True)).alias("passed"),
    ).crossJoin(stored_score.select("overall_score", "grade")).select(
        F.lit(execution_id).alias("execution_id"), F.lit("trip_feed").alias("dataset_name"),
        "total_records", "rules_run", "rules_failed", "passed",
        F.col("overall_score").cast("double").alias("overall_score"), "grade",
    )
    _write_report(summary, f"{root}/summary", execution_id)
    return spark.read.json(f"{root}/summary").filter(F.col("execution_id") == execution_id).select(
        "execution_id", "dataset_name", F.col("total_records").cast("bigint").alias("total_records"),
        F.col("rules_run").cast("int").alias("rules_run"), F.col("rules_failed").cast("int").alias("rules_failed"),
        "passed", F.col("overall_score").cast("double").alias("overall_score"), "grade",
    )


def _write_report(df: DataFrame, path: str, execution_id: str) -> None:
    out = df.drop("execution_id").withColumn("execution_id", F.lit(execution_id))
    (out.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("execution_id").json(path))
