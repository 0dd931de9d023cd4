from tierlake.session import run_folder
from tierlake.sources import files


def test_scan_columns_skips_unknown_names(spark):
    df = spark.createDataFrame([(1, 2.0, 3)], "VendorID int, fare_amount double, PULocationID int")
    out = files.scan_columns(df, ["PULocationID", "nope", "VendorID"])
    assert out.columns == ["PULocationID", "VendorID"]
    assert files.scan_columns(df, []).columns == df.columns


def test_csv_round_trip_marks_bad_fields_only(spark):
    cols = [f.name for f in files.CSV_FEED_SCHEMA.fields]
    good = [1, "2024-01-01 10:00:00", "2024-01-01 10:10:00", 1, 1.5, 1, "N", 1, 2, 1] + [1.0] * 8
    bad = [2, "2024-02-30 10:00:00", None, None, 2.5, 1, "", 1, 2, 1] + [1.0] * 8
    schema = ", ".join(f"{c} {'string' if 'datetime' in c or c == 'store_and_fwd_flag' else f.dataType.simpleString()}"
                       for c, f in zip(cols, files.CSV_FEED_SCHEMA.fields))
    df = spark.createDataFrame([tuple(good), tuple(bad)], schema)
    path = run_folder(spark, "csv-test")
    files.write_csv_feed(df, path)
    got = {r.VendorID: r for r in files.read_csv_feed(spark, path).collect()}
    assert got[1].bad_record is False and got[1].tpep_pickup_datetime is not None
    assert got[2].bad_record is True and got[2].tpep_pickup_datetime is None and got[2].passenger_count is None


def test_conform_to_contract_flags_failed_casts_and_required_nulls(spark):
    df = spark.createDataFrame([("T1", 1, "2024-01-01 10:00:00", "bad", 2.0, 1, 5.0, None, 7.0),
                                (None, None, "2024-01-01 10:00:00", "2024-01-01 10:05:00", 2.0, 1, 5.0, 1.0, 7.0)],
                               "Trip_Id string, VendorID int, tpep_pickup_datetime string, "
                               "tpep_dropoff_datetime string, trip_distance double, payment_type int, "
                               "fare_amount double, tip_amount double, total_amount double")
    rows = files.conform_to_contract(df).collect()
    assert rows[0].violations == ["tpep_dropoff_datetime"]
    assert rows[1].violations == ["Trip_Id", "VendorID"]
    assert files.conform_to_contract(df).columns[-1] == "violations"
