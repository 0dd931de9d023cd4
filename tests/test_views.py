"""Views and marts over a small star, with values worked out by hand."""

from decimal import Decimal as D

import pytest
from pyspark.sql import DataFrameWriter

from small_lake import trip, write_lake
from tierlake.plans import analytics as an, dimension_loads, trips as tp, upkeep, warehouse as wh
from tierlake.sources.files import managed_database


@pytest.fixture(scope="module")
def lake(spark):
    riders = [("S1", "R1", "Ann", "A", "a@x", " Gold", "2023-01-01"), ("S2", "R1", "Ann", "A", "a@x", "BASIC", "2024-01-20 12:00:00"),
              ("S3", "R2", "Bob", "B", None, None, "2023-01-01")]
    made = [
        trip("01-05 17:00", "01-06", total=30.0, fare=20.0, tip=3.0, passengers=2),  # Friday, peak hour
        trip("01-20 11:59", "01-21", total=10.0, fare=8.0, tip=1.0, zones=(2, 3), pay=2),  # Saturday
        trip("01-20 12:00", "01-21", total=20.0, fare=10.0, tip=None, vendor=2, passengers=None),
        trip("02-06 09:00", "02-07", total=60.0, fare=40.0, tip=6.0, minutes=60, distance=30.0, zones=(2, 3), rider="R2"),
        trip("02-06 10:00", "02-07", total=40.0, fare=30.0, tip=4.0, vendor=2, rider="nobody", pay=9),
    ]
    return write_lake(spark, made, riders=riders)


def table(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def test_revenue_views(spark, lake):
    assert table(an.monthly_revenue_growth_job(spark, lake), "month", "monthly_trip_count", "monthly_total_revenue", "prior_month_revenue", "mom_growth_percentage") == [
        (1, 3, D(60), None, None), (2, 2, D(100), D(60), D("66.67"))]
    assert table(an.revenue_summary_job(spark, lake), "month_name", "vendor_name", "total_trips", "net_total_revenue", "avg_fare_per_trip") == [
        ("February", "One Cabs", 1, D(60), D(40)), ("February", "Two Cabs", 1, D(40), D(30)),
        ("January", "One Cabs", 2, D(40), D(14)), ("January", "Two Cabs", 1, D(20), D(10))]
    days = table(an.daily_trip_summary_job(spark, lake), "day_name", "trip_count", "total_passengers", "total_distance_miles", "avg_duration_minutes", "total_revenue")
    assert days == [("Friday", 1, 2, 5.0, 30.0, D(30)), ("Saturday", 2, 1, 10.0, 30.0, D(30)), ("Tuesday", 2, 2, 35.0, 45.0, D(100))]
    assert table(an.vendor_performance_job(spark, lake), "vendor_id", "total_completed_trips", "total_fleet_miles", "avg_fleet_speed_mph") == [
        (1, 3, 40.0, 16.67), (2, 2, 10.0, 10.0)]


def test_demand_views(spark, lake):
    assert table(an.geographic_demand_job(spark, lake), "pickup_zone", "dropoff_zone", "route_trip_count", "avg_route_distance", "avg_route_fare") == [
        ("East", "South", 2, 17.5, D(24)), ("North", "East", 3, 5.0, D(20))]
    assert table(an.payment_analysis_job(spark, lake), "payment_type_name", "transaction_count", "total_tips", "payment_share_pct") == [
        ("Cash", 1, D(1), D(20)), ("Credit card", 3, D(9), D(60)), ("Unknown / Unspecified", 1, D(4), D(20))]
    assert table(an.peak_hour_analysis_job(spark, lake), "hour_of_day", "peak_hour_flag", "weekend_flag", "hourly_trips") == [
        (10, False, False, 1), (11, False, True, 1), (12, False, True, 1), (17, True, False, 1), (9, False, False, 1)]
    assert table(an.passenger_trends_job(spark, lake), "passenger_count", "trip_frequency", "avg_total_amount", "avg_tip_amount") == [(1, 4, D("32.5"), D("3.67")), (2, 1, D(30), D(3))]
    assert table(an.executive_kpis_job(spark, lake), "total_revenue", "total_trips", "avg_fare") == [(D(160), 5, D("21.6"))]
    marts = table(an.executive_mart_job(spark, lake), "daily_trips", "total_passengers", "gross_revenue")
    assert marts == sorted([(1, 2, D(30)), (1, 1, D(10)), (1, None, D(20)), (1, 1, D(60)), (1, 1, D(40))], key=repr)
    assert table(an.geographic_mart_job(spark, lake), "total_trips", "total_distance", "total_fare_revenue") == sorted(
        [(1, 5.0, D(20)), (1, 5.0, D(8)), (1, 5.0, D(10)), (1, 30.0, D(40)), (1, 5.0, D(30))], key=repr)


def test_segments_are_those_held_at_pickup(spark, lake):
    found = table(an.rider_segment_revenue_job(spark, lake), "month", "customer_segment", "trips", "riders", "revenue", "tips")
    assert [(str(m), *rest) for m, *rest in found] == [
        ("2024-01-01", "basic", 1, 1, D(20), None), ("2024-01-01", "gold", 2, 1, D(40), D(4)), ("2024-02-01", "unknown", 2, 2, D(100), D(10))]


def test_partitions_of_the_star(spark, lake):
    stats = table(upkeep.partition_stats_job(spark, lake), "partition_id", "rows")
    assert stats == [("202401", 3), ("202402", 2)]
    name = upkeep.stored_fact_table(spark, lake)
    upkeep.drop_partition(spark, name, "20240120")
    upkeep.drop_partition(spark, name, "20240121")  # no such day
    assert spark.table(name).count() == 3
    report = upkeep.expire_partitions(spark, name, "2024-02-07", 10)
    assert [(str(d), n, gone) for d, n, gone in table(report, "trip_date", "rows", "expired")] == [("2024-01-05", 1, True), ("2024-02-06", 2, False)]
    assert spark.table(name).count() == 2
    with pytest.raises(ValueError):
        upkeep.recluster(spark, name, ["nope"])
    before = sorted(map(repr, spark.table(name).collect()))
    upkeep.recluster(spark, name, ["vendor_key"])
    assert sorted(map(repr, spark.table(name).collect())) == before


def test_loads_and_date_ranges(spark, lake):
    assert wh.load_fact_full(spark, lake).where("batch_id = 'full'").count() == 5
    silver = tp.refine_trips(spark, lake)
    assert tp.scan_date_range(silver, "2024-01-20", "2024-01-20").count() == 2
    with pytest.raises(ValueError):
        tp.scan_date_range(silver, "2024-01-20", None)
    assert dimension_loads.load_location_dimension(spark, lake).where("location_key > 0").count() == 3
    assert table(wh.quality_gated_load(spark, lake, 96.0), "batch_id", "loaded", "rows_loaded") == [
        ("20240106", True, 1), ("20240121", True, 2), ("20240207", False, 0)]


def test_reclustering_writes_the_rows_once(spark, monkeypatch):
    name = f"{managed_database(spark, 'once')}.t"
    rows = spark.createDataFrame([(3, "2024-01-01"), (1, "2024-01-01"), (2, "2024-01-02")], "vendor_key int, trip_date string")
    rows.write.partitionBy("trip_date").saveAsTable(name)
    monkeypatch.setattr(DataFrameWriter, "saveAsTable", lambda *a, **k: pytest.fail("wrote a copy"))
    upkeep.recluster(spark, name, ["vendor_key"])
    assert sorted(map(tuple, spark.table(name).collect())) == sorted(map(tuple, rows.collect()))
