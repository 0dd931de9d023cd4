"""Migrating the trip database: catalog inventory, type conversion, table
mapping, chunked copy, reconciliation and the cut-over decision."""

from __future__ import annotations

import fnmatch
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierlake.operators import reconcile as rc
from tierlake.session import configure, input_version, lake_folder, path_exists, run_folder
from tierlake.tables import read_table

# --------------------------------------------------------------------------- catalog


def catalog_inventory(catalog: DataFrame) -> DataFrame:
    """Per table: type, engine, rows, bytes (data + index), columns, distinct
    indexes, foreign-key columns and whether any column auto-increments."""
    g = catalog.groupBy("database_name", "table_name").agg(
        F.max("table_type").alias("table_type"),
        F.max("engine").alias("engine"),
        F.max("table_rows").alias("table_rows"),
        F.max("data_length").alias("_data"),
        F.max("index_length").alias("_index"),
        F.count_distinct("ordinal_position").alias("column_count"),
        F.count_distinct("index_name").alias("index_count"),
        F.count_distinct(F.when(F.col("referenced_table").isNotNull(), F.col("ordinal_position"))).alias("foreign_keys"),
        F.bool_or(F.col("extra") == "auto_increment").alias("auto_increment"),
    )
    return g.select(
        "database_name", "table_name", "table_type", "engine", F.col("table_rows").cast("bigint").alias("table_rows"),
        (F.col("_data") + F.col("_index")).cast("bigint").alias("total_bytes"),
        F.col("column_count").cast("bigint").alias("column_count"),
        F.col("index_count").cast("bigint").alias("index_count"),
        F.col("foreign_keys").cast("bigint").alias("foreign_keys"),
        F.coalesce("auto_increment", F.lit(False)).alias("auto_increment"),
    ).orderBy("database_name", "table_name")


#: Rework weight and hours per occurrence of a catalog feature.
FEATURE_COSTS = {
    "myisam_tables": (5.0, 4.0),
    "fulltext_indexes": (3.0, 2.0),
    "zerofill_columns": (1.0, 0.5),
    "on_update_columns": (2.0, 1.0),
}
HOURS_PER_TABLE = 0.5


def compatibility_scores(catalog: DataFrame) -> DataFrame:
    """Per database: feature counts, score = max(0, 100 - total weight) and
    effort = 0.5 h per base table + hours per feature occurrence."""
    base = F.col("table_type") == "BASE TABLE"
    col_key = F.struct("table_name", "ordinal_position")
    g = catalog.groupBy("database_name").agg(
        F.count_distinct(F.when(base, F.col("table_name"))).alias("tables"),
        F.count_distinct(F.when(base & (F.upper("engine") == "MYISAM"), F.col("table_name"))).alias("myisam_tables"),
        F.count_distinct(F.when(F.upper("index_type") == "FULLTEXT", F.struct("table_name", "index_name"))).alias("fulltext_indexes"),
        F.count_distinct(F.when(F.lower("column_type").contains("zerofill"), col_key)).alias("zerofill_columns"),
        F.count_distinct(F.when(F.lower("extra").contains("on update"), col_key)).alias("on_update_columns"),
    )
    weight = sum((F.col(k) * w for k, (w, _) in FEATURE_COSTS.items()), F.lit(0.0))
    hours = sum((F.col(k) * h for k, (_, h) in FEATURE_COSTS.items()), F.lit(0.0))
    return g.select(
        "database_name", *[F.col(c).cast("bigint").alias(c) for c in ("tables", *FEATURE_COSTS)],
        F.greatest(F.lit(0.0), 100.0 - weight).cast("double").alias("score"),
        (F.col("tables") * HOURS_PER_TABLE + hours).cast("double").alias("effort_hours"),
    )


# --------------------------------------------------------------------------- types


def convert_types(df: DataFrame) -> DataFrame:
    """Cast source trip rows by the migration type map: ``tinyint(1)`` to
    boolean (0/1, anything else unfit), ``set`` text to an array, ``datetime``
    to a zone-less timestamp; count the non-NULL values that did not fit."""
    converted = {
        "is_shared": F.when(F.col("is_shared") == 0, F.lit(False)).when(F.col("is_shared") == 1, F.lit(True)),
        "extras": F.when(F.col("extras") == "", F.array().cast("array<string>")).otherwise(
            F.split(F.col("extras"), ",", -1)),
        "pickup_datetime": F.col("pickup_datetime").cast(T.TimestampNTZType()),
    }
    unfit = sum(
        ((F.col(c).isNotNull() & e.isNull()).cast("int") for c, e in converted.items()), F.lit(0)
    )
    return df.select(
        *[converted.get(c, F.col(c)).alias(c) for c in df.columns],
        unfit.cast("int").alias("unfit_values"),
    )


#: Target names per source table, column renames and excluded table globs.
TABLE_MAPPING = {"trips": ("fact_taxi_trips", {"id": "trip_id"})}
EXCLUDED_TABLES = ("mysql_sys_logs", "temp_staging_*", "schema_migrations")


def target_trips(source: DataFrame) -> DataFrame:
    """Source trip rows under the target's column names and types."""
    return convert_types(source).drop("unfit_values").withColumnsRenamed(TABLE_MAPPING["trips"][1])


def apply_table_mapping(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    root: str,
    mapping: dict = TABLE_MAPPING,
    excluded: Sequence[str] = EXCLUDED_TABLES,
) -> dict[str, str]:
    """Copy each source table to its mapped (lower-cased) name with renamed
    columns and converted types, skipping excluded tables; returns written paths."""
    written = {}
    for name, df in tables.items():
        if any(fnmatch.fnmatch(name, pat) for pat in excluded):
            continue
        target, renames = mapping.get(name, (name, {}))
        out = convert_types(df).drop("unfit_values") if name == "trips" else df
        out = out.withColumnsRenamed(renames)
        path = f"{root}/{target.lower()}"
        out.write.mode("overwrite").parquet(path)
        written[target.lower()] = path
    return written


# --------------------------------------------------------------------------- chunked copy


#: Chunks written and verified together.
WAVE_CHUNKS = 1000


def copy_in_chunks(spark: SparkSession, source: DataFrame, target_path: str, ledger_path: str, *, key: str = "id",
                   size: int = rc.CHUNK_SIZE, wave_chunks: int = WAVE_CHUNKS) -> DataFrame:
    """Copy ``source`` into ``target_path`` chunk by chunk; returns the ledger.

    Chunks are copied in waves.  A wave replaces its own folder, is read back and
    compared with the source's checksums; its verified chunks are then recorded.  A
    copy that stopped goes on with the first wave that isn't recorded in full.  A
    chunk that differs stops the copy after the wave's other chunks are recorded."""
    expected_path = run_folder(spark, "chunk-sums")
    rc.chunk_ledger(source, key, size).write.parquet(expected_path)
    expected = spark.read.parquet(expected_path)
    wave = F.floor(F.col("chunk_no") / wave_chunks).cast("bigint")
    pending = expected
    if path_exists(spark, ledger_path):
        pending = expected.join(spark.read.parquet(ledger_path).select("chunk_no"), "chunk_no", "left_anti")
    origin = source.agg(F.min(key)).first()[0]
    numbered = source.withColumn("chunk_no", F.floor((F.col(key) - F.lit(origin)) / size).cast("bigint"))
    # one number per wave; waves are few whatever the table's size
    for number in [r[0] for r in pending.select(wave).distinct().orderBy(1).collect()]:
        first, end = number * wave_chunks, (number + 1) * wave_chunks
        inside = (F.col("chunk_no") >= first) & (F.col("chunk_no") < end)
        path = f"{target_path}/wave={number}"
        numbered.filter(inside).drop("chunk_no").write.mode("overwrite").parquet(path)
        sums = expected.filter(inside)
        check = rc.verify_chunks(sums, rc.chunk_ledger(spark.read.parquet(path), key, size, origin=origin)).filter("source_rows > 0")
        good = sums.join(check.filter("verified").select("chunk_no"), "chunk_no", "left_semi")
        if path_exists(spark, ledger_path):
            good = good.join(spark.read.parquet(ledger_path).select("chunk_no"), "chunk_no", "left_anti")
        good.select(*expected.columns).write.mode("append").parquet(ledger_path)
        bad = check.filter(~F.col("verified")).select("chunk_no").first()
        if bad:
            raise RuntimeError(f"chunk {bad[0]} failed verification; not recorded")
    return spark.read.schema(expected.schema).parquet(ledger_path)


# --------------------------------------------------------------------------- jobs


def _pair(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "legacy_trips"), read_table(spark, data_dir, "migrated_trips")


def catalog_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_inventory(read_table(spark, data_dir, "catalog_columns"))


def compatibility_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return compatibility_scores(read_table(spark, data_dir, "catalog_columns"))


def convert_types_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return convert_types(read_table(spark, data_dir, "legacy_trips"))


def apply_table_mapping_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the source trips table to its target and return the rows written."""
    configure(spark)
    root = run_folder(spark, "mapped")
    written = apply_table_mapping(spark, {"trips": read_table(spark, data_dir, "legacy_trips")}, root)
    return spark.read.parquet(written["fact_taxi_trips"])


def row_hash_job(spark: SparkSession, data_dir: str) -> DataFrame:
    legacy = read_table(spark, data_dir, "legacy_trips")
    return rc.with_row_hash(legacy, exclude=("id",)).select("id", "row_hash")


def table_checksum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s, t = _pair(spark, data_dir)
    return rc.table_checksums(s, t, ("legacy_trips", "migrated_trips"))


def chunk_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.chunk_ledger(read_table(spark, data_dir, "legacy_trips"))


def verify_chunks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s, t = _pair(spark, data_dir)
    origin = s.agg(F.min("id")).first()[0]
    return rc.verify_chunks(rc.chunk_ledger(s, origin=origin), rc.chunk_ledger(t, origin=origin))


def copy_table_in_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the source trip table in verified chunks; returns the final ledger."""
    configure(spark)
    root = lake_folder(spark, data_dir, f"chunk-copy-{input_version(spark, data_dir, ['legacy_trips'])}")
    source = read_table(spark, data_dir, "legacy_trips")
    return copy_in_chunks(spark, source, f"{root}/target", f"{root}/ledger")


def row_count_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s, t = _pair(spark, data_dir)
    return row_count_check(s, t)


def row_count_check(source: DataFrame, target: DataFrame, table_name: str = "trips") -> DataFrame:
    sc = source.agg(F.count(F.lit(1)).alias("source_count"))
    tc = target.agg(F.count(F.lit(1)).alias("target_count"))
    return sc.crossJoin(tc).select(
        F.lit(table_name).alias("table_name"), "source_count", "target_count",
        (F.col("target_count") - F.col("source_count")).alias("difference"),
        (F.col("target_count") == F.col("source_count")).alias("matches"),
    )


def row_diff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s, t = _pair(spark, data_dir)
    return rc.row_diff(s, t)


def null_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s, t = _pair(spark, data_dir)
    return rc.null_distribution(s, "legacy_trips").unionByName(rc.null_distribution(t, "migrated_trips")).drop("pos")


def orphan_counts(spark: SparkSession, data_dir: str, child: DataFrame) -> DataFrame:
    """Orphans per foreign key of the trip table.  Both parents are fixed
    lookups (265 zones, a few vendors), so they are broadcast."""
    zones = read_table(spark, data_dir, "taxi_zones")
    fleet = read_table(spark, data_dir, "fleet_operators")
    return (
        rc.orphan_count(child, "pickup_location_id", zones, "location_id", "taxi_zones.location_id", True)
        .unionByName(rc.orphan_count(child, "dropoff_location_id", zones, "location_id", "taxi_zones.location_id", True))
        .unionByName(rc.orphan_count(child, "vendor_id", fleet, "vendor_id", "fleet_operators.vendor_id", True))
    )


def orphan_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_counts(spark, data_dir, read_table(spark, data_dir, "migrated_trips"))


RUN_TIME = "2024-07-01 00:00:00"


def reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict row for the trip table."""
    s, t = _pair(spark, data_dir)
    counts = row_count_check(s, t).select("table_name", F.col("matches").alias("counts_match"))
    sums = rc.table_checksums(s, t, ("legacy_trips", "migrated_trips")).agg(
        F.min("matches").alias("checksums_match"))
    diffs = rc.row_diff(s, t).agg(F.count(F.lit(1)).cast("bigint").alias("differing_keys"))
    orphans = orphan_counts(spark, data_dir, t).agg(F.sum("orphans").cast("bigint").alias("orphans"))
    v = counts.crossJoin(sums).crossJoin(diffs).crossJoin(orphans)
    return v.withColumn(
        "passed",
        F.col("counts_match") & F.col("checksums_match") & (F.col("differing_keys") == 0) & (F.col("orphans") == 0),
    )


def reconcile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migration verdict for the trip table, stored with the run time."""
    configure(spark)
    path = run_folder(spark, "verdicts")
    reconcile(spark, data_dir).withColumn("run_time", F.to_timestamp(F.lit(RUN_TIME))).write.mode(
        "append").parquet(path)
    return spark.read.parquet(path).select(
        "table_name", "counts_match", "checksums_match", "differing_keys", "orphans", "passed")


def replication_lag(changes: DataFrame, threshold_seconds: float = 10.0) -> DataFrame:
    """Per replicated table: greatest log position, lag of the latest applied
    entry (seconds, fractions kept) and whether it is within the threshold."""
    applied = F.col("applied_ts").isNotNull()
    lag = (F.unix_micros("applied_ts") - F.unix_micros("commit_ts")) / 1e6
    g = changes.groupBy("source_table").agg(
        F.max(F.struct("log_file", "log_position")).alias("_pos"),
        F.max(F.when(applied, F.struct(F.col("change_seq"), lag.alias("lag")))).alias("_last"),
        F.count_distinct(F.when(applied, F.col("change_seq"))).alias("applied_entries"),
    )
    return g.select(
        "source_table", F.col("_pos.log_file").alias("last_log_file"), F.col("_pos.log_position").alias("last_log_position"),
        F.col("_last.change_seq").alias("last_change_seq"), F.col("_last.lag").cast("double").alias("lag_seconds"),
        (F.col("_last.lag") <= threshold_seconds).alias("ready"),
        F.col("applied_entries").cast("bigint").alias("applied_entries"),
    )


def replication_lag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return replication_lag(read_table(spark, data_dir, "row_changes"))


def cutover_readiness(verdicts: DataFrame, lags: DataFrame, max_lag: float = 5.0) -> DataFrame:
    """Ready when at least one table was reconciled, all passed and the
    largest replication lag is known and at most ``max_lag`` seconds."""
    v = verdicts.agg(F.count(F.lit(1)).cast("bigint").alias("tables_checked"),
                     F.count_if("passed").cast("bigint").alias("tables_passed"))
    m = lags.agg(F.max("lag_seconds").alias("max_lag_seconds"))
    return v.crossJoin(m).withColumn("ready", F.coalesce(
        (F.col("tables_checked") > 0) & (F.col("tables_passed") == F.col("tables_checked"))
        & F.col("max_lag_seconds").isNotNull() & (F.col("max_lag_seconds") <= max_lag), F.lit(False)))


def cutover_readiness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cutover_readiness(reconcile(spark, data_dir), replication_lag(read_table(spark, data_dir, "row_changes")))
