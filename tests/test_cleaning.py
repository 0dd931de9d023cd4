import datetime as dt

from pyspark.sql import functions as F

from tierlake.functions import exact_timestamp
from tierlake.operators.cleaning import drop_null_keys, keep_latest
from tierlake.operators.dealing import deal_out, sizes_of
from tierlake.plans import trips


def test_exact_timestamp_accepts_only_the_feed_layout(spark):
    texts = ["2024-01-05 10:00:00", " 2024-01-05 10:00:00", "2024-02-30 10:00:00", "2024-1-05 10:00:00",
             "2024-01-05T10:00:00", "N/A", "", None, "2024-02-29 23:59:59", "2023-02-29 00:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(exact_timestamp("t")).collect()]
    assert got[0] == dt.datetime(2024, 1, 5, 10, 0, 0)
    assert got[8] == dt.datetime(2024, 2, 29, 23, 59, 59)
    assert all(v is None for i, v in enumerate(got) if i not in (0, 8))


def test_exact_timestamp_reads_no_format(spark):
    df = spark.createDataFrame([("2024-02-29 23:59:59",), ("2024-02-29 23:59:59\n",), ("2024-02-30 00:00:00",), ("2024-01-01 24:00:00",)], "t string")
    times = df.select(exact_timestamp("t").alias("t"))
    # a format would be interpreted anew for each row
    assert "gettimestamp" not in times._jdf.queryExecution().optimizedPlan().toString()
    assert [str(r.t) for r in times.select(F.col("t").cast("string").alias("t")).collect()] == ["2024-02-29 23:59:59", "None", "None", "None"]


def test_drop_null_keys_keeps_non_null(spark):
    df = spark.createDataFrame([("1", "x"), (None, "y")], "id string, timestamp string")
    assert drop_null_keys(df, ["id"]).count() == 1


def test_keep_latest_sorts_wide_rows_only_after_the_shuffle(spark):
    rows = spark.createDataFrame([(2, 1, "a"), (1, 5, None), (1, 5, "b"), (None, 1, "x"), (None, 2, "y"), (3, 7, "p"), (3, 7, "p")], "k int, o int, v string")
    latest = keep_latest(rows, ["k"], ["o"], sort_by_keys=True)
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "rangepartitioning(k" in plan
    assert "Sort" not in plan[plan.index("Exchange"):]
    assert [tuple(r) for r in latest.collect()] == [(None, 2, "y"), (1, 5, "b"), (2, 1, "a"), (3, 7, "p")]


def test_keep_latest_matches_brute_force(spark):
    rows = [(1, None, "a"), (1, 5, None), (1, 5, "b"), (2, None, None), (None, 1, "x"), (None, 2, "y"),
            (3, 7, "p"), (3, 7, "p"), (3, 2, "z")]
    df = spark.createDataFrame(rows, "k int, o int, v string")
    got = {r.k: (r.o, r.v) for r in keep_latest(df, ["k"], ["o"]).collect()}

    def rank(row):  # NULL lowest, as in the operator
        return tuple((x is not None, x) for x in row[1:])

    expected = {}
    for r in rows:
        if r[0] not in expected or rank(r) > rank((None,) + expected[r[0]]):
            expected[r[0]] = (r[1], r[2])
    assert got == expected


def test_derived_fields_known_answer(spark):
    df = spark.createDataFrame(
        [(1, "2024-01-15 17:00:00", "2024-01-15 17:30:00", 10.0, 4.0, 20.0)],
        "VendorID int, tpep_pickup_datetime string, tpep_dropoff_datetime string, trip_distance double, "
        "tip_amount double, total_amount double",
    )
    parsed = df.withColumns({c: exact_timestamp(c) for c in trips.TIME_COLUMNS})
    r = trips.derive_trip_fields(parsed).first()
    assert (r.pickup_hour, r.trip_duration_minutes, r.tip_percentage, r.average_speed_mph) == (17, 30.0, 20.0, 20.0)
    assert r.weekend_flag is False and r.peak_hour_flag is True


def test_refine_metrics_add_up(spark, odd_dir):
    feed = spark.read.parquet(f"{odd_dir}/trip_feed.parquet")
    manifests = spark.read.parquet(f"{odd_dir}/feed_manifests.parquet")
    from tierlake.tables import utc_timestamps

    ok = trips.successful_feed(utc_timestamps(feed), manifests)
    m = trips.refine_metrics(ok).agg(*[F.sum(c).alias(c) for c in (
        "records_read", "invalid_records", "duplicate_records", "filtered_records", "records_written")]).first()
    assert m.records_read == m.invalid_records + m.duplicate_records + m.filtered_records + m.records_written
    assert m.records_written == trips.refine(ok).count()
    assert m.records_read == ok.count()


def test_refine_keeps_one_row_per_key_and_only_valid_trips(spark, odd_dir):
    from tierlake.tables import read_table

    feed = read_table(spark, odd_dir, "trip_feed")
    silver = trips.refine(trips.successful_feed(feed, read_table(spark, odd_dir, "feed_manifests")))
    assert silver.groupBy("VendorID", "tpep_pickup_datetime").count().filter("count > 1").count() == 0
    bad = silver.filter(~((F.col("tpep_dropoff_datetime") > F.col("tpep_pickup_datetime"))
                          & (F.col("trip_distance") > 0) & (F.col("total_amount") >= 0)))
    assert bad.count() == 0


def test_failed_manifests_are_not_read(spark, odd_dir):
    from tierlake.tables import read_table

    feed = read_table(spark, odd_dir, "trip_feed")
    manifests = read_table(spark, odd_dir, "feed_manifests")
    read = trips.read_manifest_payloads(feed, manifests)
    ok_uris = {r[0] for r in manifests.filter(trips.succeeded(F.col("status"))).select("payload_uri").collect()}
    assert {r[0] for r in read.select("source_file").distinct().collect()} <= ok_uris
    assert read.count() == feed.filter(F.col("source_file").isin(list(ok_uris))).count()


def test_rows_dealt_out_by_size_are_read_once(spark):
    rows = spark.range(90_000).selectExpr("cast(if(id < 80000, 1, id % 3) as int) as day", "cast(id % 40000 as int) as k", "id as o")
    sizes = sizes_of(rows, "day")
    latest = keep_latest(rows, ["day", "k"], ["o"], sizes=sizes)
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" not in plan and plan.count("Exchange") == 2  # the other one broadcasts the sizes
    assert sorted(map(tuple, latest.collect())) == sorted(map(tuple, keep_latest(rows, ["day", "k"], ["o"]).collect()))
    parts = deal_out(rows, ["day", "k"], sizes).groupBy("_part").agg(F.count("*").alias("n"), F.min("day").alias("first")).orderBy("_part").collect()
    assert len(parts) == 4 and max(p.n for p in parts) < 30_000  # a large day is shared out
    assert [p.first for p in parts] == sorted(p.first for p in parts)


def test_rows_of_unknown_size_are_kept(spark):
    rows = spark.createDataFrame([(None, 1, 1), (None, 1, 2), (5, 1, 1), (6, 1, 1)], "day int, k int, o int")
    for sizes in ({}, {None: 2, 5: 1}):
        assert {tuple(r) for r in keep_latest(rows, ["day", "k"], ["o"], sizes=sizes).collect()} == {(None, 1, 2), (5, 1, 1), (6, 1, 1)}
