import datetime as dt
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from small_lake import trip, write_lake
from tierlake.plans.migration_run import migrate_trip_table
from tierlake.session import run_folder
from tierlake.streaming import arrivals as ar, jobs
from tierlake.streaming.assertions import stream_quality_assertions
from tierlake.streaming.changes import apply_to_replica, run_change_stream

SCHEMA = ("change_seq bigint, log_file string, log_position bigint, source_table string, op string, row_key bigint, "
          "commit_ts timestamp, applied_ts timestamp, vendor_id int, pickup_location_id int, "
          "fare_amount decimal(10,2), total_amount decimal(10,2), pickup_datetime timestamp")
T0 = dt.datetime(2024, 1, 1)


def _change(seq, op, key, fare):
    money = None if fare is None else Decimal(fare)
    return (seq, "f1", seq, "trips", op, key, T0, T0, 1, 1, money, money, T0)


def test_change_stream_restart_and_late_entries(spark):
    # Made-up change log: key 1 is deleted at 3 and a late update at 2 arrives after the delete.
    parts = [[_change(1, "INSERT", 1, 1), _change(4, "update", 2, 4)],
             [_change(3, "DELETE", 1, None), _change(5, "INSERT", 3, 5)],
             [_change(2, "UPDATE", 1, 2), _change(4, "update", 2, 4)]]
    root = run_folder(spark, "stream-test")
    src = f"{root}/log"
    for i, p in enumerate(parts):
        spark.createDataFrame(p, SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{src}/part{i}")
    flat = f"{root}/flat"
    spark.read.parquet(f"{src}/part0", f"{src}/part1", f"{src}/part2").coalesce(1).write.parquet(flat)
    # one run over the whole log vs. a run stopped after the first file and restarted
    run_change_stream(spark, flat, "*.parquet", f"{root}/s1", f"{root}/c1")
    stepwise = f"{root}/arrive"
    for i in range(3):
        spark.read.parquet(f"{src}/part{i}").write.mode("append").parquet(stepwise)
        run_change_stream(spark, stepwise, "*.parquet", f"{root}/s2", f"{root}/c2", max_files=1)
    a = spark.read.parquet(f"{root}/s1").drop("bucket")
    b = spark.read.parquet(f"{root}/s2").drop("bucket")
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    base = spark.createDataFrame([(1, 9, "x"), (2, 9, "y"), (7, 9, "z")], "id bigint, vendor_id int, note string")
    base = base.withColumns({"pickup_location_id": F.lit(0), "fare_amount": F.lit(0).cast("decimal(10,2)"),
                             "total_amount": F.lit(0).cast("decimal(10,2)"),
                             "pickup_datetime": F.lit(T0).cast("timestamp")})
    rep = {r.id: r for r in apply_to_replica(base, a).collect()}
    assert set(rep) == {2, 3, 7}
    assert rep[2].note == "y" and float(rep[2].fare_amount) == 4.0
    assert rep[3].note is None


@pytest.mark.parametrize("job, table", [(jobs.apply_change_stream, "row_changes"), (jobs.stream_refine_trips, "trip_feed"),
                                        (jobs.windowed_failure_alerts, "metric_points")])
def test_a_table_written_anew_is_read_again(spark, small_dir, tmp_path, job, table):
    rows = pq.read_table(f"{small_dir}/{table}.parquet")
    pq.write_table(pq.read_table(f"{small_dir}/legacy_trips.parquet"), tmp_path / "legacy_trips.parquet")
    results = []
    half = list(range(0, len(rows), 2))
    for chosen in (half, [*range(len(rows)), *half]):
        pq.write_table(rows.take(chosen), tmp_path / f"{table}.parquet")
        results.append(sorted(map(repr, job(spark, str(tmp_path)).collect())))
    assert results[0] != results[1]


def _arrive(spark, folder, rows):
    rows.coalesce(1).write.mode("append").parquet(folder)


def test_trips_are_cleaned_as_they_arrive(spark):
    trips = [
        trip("01-02 10:00", "01-03"),
        trip("01-02 10:00", "01-04", total=99.0),  # the same trip again
        trip("11-05 10:00", "01-04"),  # a pickup ten months after its arrival, which must not count
        trip("01-03 10:00", "01-05"), trip("01-03 11:00", "01-05", distance=0.0),
        trip("04-01 10:00", "04-02"),
        trip("02-16 10:00", "04-03"), trip("02-16 09:00", "04-03"),  # the second is late: over 45 days before April 1, 10:00
        trip("01-02 10:00", "04-04"), trip("02-20 10:00", "04-04", rider="R2"), trip("02-16 10:00", "04-04", total=7.0),
    ]
    feed = spark.read.parquet(f"{write_lake(spark, trips)}/trip_feed.parquet")
    stepwise, root = run_folder(spark, "arriving"), run_folder(spark, "refined")
    landings = [["2024-01-03", "2024-01-04"], ["2024-01-05"], ["2024-04-02", "2024-04-03"], ["2024-04-04"]]
    for days in landings:
        _arrive(spark, stepwise, feed.where(F.to_date("ingested_at").cast("string").isin(days)))
        found = jobs.run_refine_stream(spark, stepwise, root)
    whole, other = run_folder(spark, "arrived"), run_folder(spark, "refined")
    _arrive(spark, whole, feed)
    at_once = jobs.run_refine_stream(spark, whole, other)
    expected = [("2024-01-02 10:00:00", 20.0), ("2024-01-03 10:00:00", 20.0), ("2024-02-16 10:00:00", 20.0), ("2024-02-20 10:00:00", 20.0),
                ("2024-04-01 10:00:00", 20.0), ("2024-11-05 10:00:00", 20.0)]
    for result in (found, at_once):
        assert sorted((str(r.tpep_pickup_datetime), r.total_amount) for r in result.collect()) == expected
    bad = spark.read.parquet(f"{root}/quarantine").collect()
    assert [r._failed_checks for r in bad] == [["positive_distance"]]


def test_windows_leave_the_stream_once(spark):
    def sample(ts, received, text="failed "):
        return ("pipeline_status", f"2024-01-{ts}", text, f"2024-01-{received}")

    parts = [
        [sample("01 10:00:10", "01 10:01:00"), sample("01 10:00:50", "01 10:01:00"), sample("01 10:05:00", "01 10:06:00")],
        [sample("03 09:00:00", "03 09:00:01", "SUCCESS"), sample("01 10:00:20", "03 09:00:02"), sample("02 10:00:00", "03 09:00:02")],
        [sample("03 08:59:59", "03 10:00:00"), sample("09 00:00:00", "09 00:00:00", "SUCCESS")],
    ]
    folder, root, emitted = run_folder(spark, "samples"), run_folder(spark, "windows"), []
    for part in parts:
        rows = spark.createDataFrame(part, "metric_name string, ts string, value_text string, received_at string")
        _arrive(spark, folder, rows.withColumns({c: F.to_timestamp(c) for c in ("ts", "received_at")}))
        ar.drain(spark, folder, f"{root}/checkpoint", lambda b, e: jobs.on_time_failures(spark, root, b, e))
        result = jobs.count_windows(spark, root)
        emitted.append(spark.read.parquet(f"{root}/windows").count())
    assert sorted((str(r.window_start), r.failures) for r in result.collect()) == [
        ("2024-01-01 10:00:00", 2), ("2024-01-01 10:05:00", 1), ("2024-01-02 10:00:00", 1), ("2024-01-03 08:59:00", 1)]
    assert emitted == [0, 2, 4]


@pytest.fixture(scope="module")
def folder_lake(spark, small_dir):
    """The lake's tables, each stored as a folder of two files."""
    folder = run_folder(spark, "folder-lake")
    for table in ("row_changes", "legacy_trips", "migrated_trips", "trip_feed", "metric_points", "taxi_zones", "fleet_operators"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").repartition(2).write.parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.mark.parametrize("job", [
    jobs.apply_change_stream,
    jobs.reconcile_after_changes,
    migrate_trip_table,
    stream_quality_assertions,
    jobs.stream_refine_trips,
    jobs.windowed_failure_alerts,
])
def test_a_table_may_be_a_folder_of_files(spark, small_dir, folder_lake, job):
    rows = lambda folder: sorted(map(repr, job(spark, folder).collect()))
    found = rows(folder_lake)
    assert found and found == rows(small_dir)
