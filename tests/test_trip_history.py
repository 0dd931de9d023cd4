"""Versions of source trips, against a replay of the log in plain Python."""

import random

from tierlake.plans.trip_history import source_trip_history, trip_history, trips_as_of
from tierlake.streaming.jobs import apply_change_stream
from tierlake.tables import read_table

SNAPSHOT = "id bigint, vendor_id int, pickup_location_id int, fare_amount decimal(10,2), total_amount decimal(10,2), pickup_datetime timestamp, rider_note string"
LOG = "change_seq bigint, op string, row_key bigint, commit_ts timestamp, vendor_id int, pickup_location_id int, fare_amount decimal(10,2), total_amount decimal(10,2), pickup_datetime timestamp"


def test_any_point_in_time_can_be_restored(spark):
    pick = random.Random(7)
    start = {key: (key, 0, f"note {key}") for key in range(4)}
    # a made-up log in which one key has most entries; some are replayed and all are shuffled
    log = [(seq, pick.choice(["INSERT", "update", "Update", "DELETE"]), pick.choice([1, 1, 1, 1, 2, 5, 6]), seq % 9) for seq in range(1, 400)]
    arrived = log + log[::7]
    pick.shuffle(arrived)
    changes = spark.createDataFrame([(seq, op, key, None, vendor, None, None, None, None) for seq, op, key, vendor in arrived], LOG)
    snapshot = spark.createDataFrame([(key, vendor, 3, None, None, None, note) for key, vendor, note in start.values()], SNAPSHOT)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # keeps small ranges apart, as large ones are
    try:
        history = trip_history(snapshot, changes).cache()
        history.count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for until in (0, 1, 57, 200, 399):
        state = dict(start)
        for seq, op, key, vendor in log[:until]:
            if op == "DELETE":
                state.pop(key, None)
            else:
                state[key] = (key, vendor, f"note {key}" if key in start else None)
        assert sorted((r.id, r.vendor_id, r.rider_note) for r in trips_as_of(history, until).collect()) == sorted(state.values())
    assert history.count() == len(start) + sum(op != "DELETE" for _, op, _, _ in log)


def test_versions_in_force_are_the_replica(spark, small_dir):
    history = source_trip_history(spark, small_dir)
    columns = read_table(spark, small_dir, "legacy_trips").columns
    rows = lambda df: sorted(map(repr, df.select(*columns).collect()))
    assert rows(history.where("to_seq is null")) == rows(apply_change_stream(spark, small_dir))
    assert rows(trips_as_of(history, 0)) == rows(read_table(spark, small_dir, "legacy_trips"))
