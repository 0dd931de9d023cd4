"""Rules asserted on arriving trips."""

from collections import Counter

from small_lake import trip, write_lake
from tierlake.operators.quality import TRIP_RULES, tag_failures
from tierlake.session import run_folder
from tierlake.streaming.assertions import assert_arrivals, stream_quality_assertions
from tierlake.tables import read_table


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_failures_by_hour_of_arrival(spark):
    good = [trip("01-02 10:00", "01-03 06:10") for _ in range(9)]
    bad = [trip("01-02 10:00", "01-03 06:59", passengers=None, distance=0.0), trip("01-02 10:00", "01-03 07:00", vendor=None)]
    feed = read_table(spark, write_lake(spark, good + bad), "trip_feed")
    folder, root = run_folder(spark, "arriving"), run_folder(spark, "assertions")
    for start in (feed.where("VendorID is null"), feed.where("VendorID is not null")):
        start.coalesce(1).write.mode("append").parquet(folder)
        assert_arrivals(spark, folder, root, max_files=1)
    found = assert_arrivals(spark, folder, root)
    by_rule = {(r.window_start.hour, r.rule_name): r for r in found.collect()}
    assert len(by_rule) == 2 * len(TRIP_RULES)
    six = by_rule[6, "trip_distance:range"]
    assert tuple(six)[3:] == (10, 1, 1, 10.0, False) and six.window_end.hour == 7
    assert tuple(by_rule[6, "VendorID:not_null"])[3:] == (10, 0, 1, 10.0, False)
    assert [tuple(by_rule[7, f"VendorID:{kind}"])[3:] for kind in ("not_null", "allowed_values")] == [(1, 1, 1, 100.0, True)] * 2
    assert rows(found) == rows(assert_arrivals(spark, folder, run_folder(spark, "assertions")))


def test_hours_add_up_to_the_feed(spark, small_dir):
    feed = read_table(spark, small_dir, "trip_feed")
    failed = Counter(rule for r in tag_failures(feed, TRIP_RULES).select("_failed_rules").collect() for rule in r[0])
    total, found = Counter(), Counter()
    for r in stream_quality_assertions(spark, small_dir).collect():
        total[r.rule_name] += r.total_records
        found[r.rule_name] += r.failed_records
    assert set(total.values()) == {feed.count()} and +found == failed
