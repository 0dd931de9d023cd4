"""A small lake, made up for the tests, whose figures can be worked out by hand."""

from pyspark.sql import functions as F

from tierlake.session import run_folder

FEED_SCHEMA = (
    "VendorID int, tpep_pickup_datetime string, tpep_dropoff_datetime string, passenger_count int, trip_distance double, "
    "RatecodeID int, store_and_fwd_flag string, PULocationID int, DOLocationID int, payment_type int, fare_amount double, "
    "extra double, mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, total_amount double, "
    "congestion_surcharge double, Trip_Id string, customer_id string, source_file string, landed string"
)


def trip(pickup, landed, *, minutes=30, vendor=1, total=20.0, tip=2.0, fare=15.0, distance=5.0, passengers=1, pay=1, rate=1,
         zones=(1, 2), rider="R1", payload=None):
    """One feed row; times are 2024's ``MM-dd HH:mm``, ``landed`` a day or a time."""
    hour, minute = int(pickup[6:8]), int(pickup[9:11]) + minutes
    dropoff = f"2024-{pickup[:6]}{hour + minute // 60:02d}:{minute % 60:02d}:00"
    landed = landed if " " in landed else f"{landed} 06:00"
    return (vendor, f"2024-{pickup}:00", dropoff, passengers, distance, rate, "N", *zones, pay, fare, 0.5, 0.5, tip, 0.0, 1.0,
            total, 0.0, None, rider, payload or f"p-{landed[:5]}", f"2024-{landed}:00")


def write_lake(spark, trips, folder=None, failed=(), riders=()):
    """Stores the input tables of a lake; returns its folder.  ``failed`` names payloads
    that failed.  In a folder given, only the feed and its manifests are written anew."""
    known = folder is not None
    folder = folder or run_folder(spark, "small-lake")
    feed = spark.createDataFrame(trips, FEED_SCHEMA).withColumn("ingested_at", F.to_timestamp("landed")).drop("landed")
    payloads = sorted({t[-2] for t in trips})
    riders = list(riders) or [("S1", "R1", "Ann", "A", "a@x", "Gold", "2023-01-01")]
    tables = {
        "trip_feed": feed,
        "feed_manifests": spark.createDataFrame(
            [(f"e{i}", "1", "FAILED" if p in failed else "success ", "city_taxi", "yellow_trips", p, "0" * 64, "2024-01-01T00:00:00Z", 9) for i, p in enumerate(payloads)],
            "execution_id string, manifest_version string, status string, source string, entity string, payload_uri string, "
            "checksum_sha256 string, timestamp_utc string, payload_bytes long"),
        "taxi_zones": spark.createDataFrame(
            [(1, "Bronx", "North", "Boro", 1.0, 1.0), (2, "Queens", "East", "Boro", 2.0, 2.0), (3, "Queens", "South", None, 3.0, 3.0)],
            "location_id long, borough string, zone string, service_zone string, latitude double, longitude double"),
        "fleet_operators": spark.createDataFrame(
            [(1, "One Cabs", "one@x", "Gold", "2024-01-01"), (2, "Two Cabs", None, "Silver", "2024-01-01")],
            "vendor_id long, vendor_name string, contact_email string, service_tier string, at string").withColumn("snapshot_ts", F.to_timestamp("at")).drop("at"),
        "rider_snapshots": spark.createDataFrame(
            riders, "SK_Customer_Id string, NK_Customer_Number string, First_Name string, Last_Name string, Email string, Customer_Segment string, at string"
        ).withColumn("Effective_Start_Date", F.to_timestamp("at")).drop("at"),
    }
    for name, table in list(tables.items())[: 2 if known else None]:
        table.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
