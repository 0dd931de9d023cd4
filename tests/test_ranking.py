"""Numbering rows in groups that span several tasks."""

import random
from collections import defaultdict

import pytest

from small_lake import trip, write_lake
from tierlake.operators.ranking import number_in_groups
from tierlake.plans import trips


@pytest.fixture
def many_ranges(spark):
    """Keeps small ranges apart, as large ones are."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_a_group_with_most_of_the_rows(spark, many_ranges):
    pick = random.Random(4)
    rows = [(pick.choice([None, 1, 1, 1, 1, 2, 3]), pick.choice([None, "x"]), pick.choice([None, *range(50)]), i % 3) for i in range(3000)]
    found = number_in_groups(spark.createDataFrame(rows, "k int, j string, a int, b int").repartition(5), ["k", "j"], ["a", "b"]).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r[:2]].append((-1 if r[2] is None else r[2], r[3]))
    seen = defaultdict(list)
    for r in found:
        seen[r.k, r.j].append((r.row_no, (-1 if r.a is None else r.a, r.b)))
        best = max(groups[r.k, r.j])
        assert (r["first"].k, r["first"].j, -1 if r["first"].a is None else r["first"].a, r["first"].b) == (r.k, r.j, *best)
    assert len(found) == len(rows)
    for key, values in groups.items():
        assert sorted(seen[key]) == list(enumerate(sorted(values, reverse=True), 1))


def test_what_deduplication_replaced(spark, many_ranges):
    made = [
        trip("01-02 10:00", "01-03", tip=1.0), trip("01-02 10:00", "01-04", tip=5.0), trip("01-02 10:00", "01-04", tip=5.0),
        trip("01-02 10:00", "01-03", zones=(3, 1), tip=None), trip("01-02 10:00", "01-05", payload="bad"),
        trip("01-02 10:00", "01-03", vendor=None, distance=0.0),
    ]
    folder = write_lake(spark, made, failed={"bad"})
    found = sorted((r.VendorID or 0, r.row_no, r.kind, r.tip_amount, r.kept_tip_amount, r.kept_source_file, r.in_silver)
                   for r in trips.silver_trip_dedupe_audit(spark, folder).collect())
    assert found[0] == (0, 1, "kept", 2.0, 2.0, "p-01-03", False)
    assert [f[:4] for f in found[1:3]] == [(1, 1, "kept", 5.0), (1, 2, "repeat", 5.0)]
    assert {f[2:4] for f in found[3:]} == {("resend", 1.0), ("other_trip", None)}
    assert all(f[4:] == (5.0, "p-01-04", True) for f in found[1:])


def test_the_write_counts_what_the_metrics_count(spark, small_dir):
    path = trips.silver_table(spark, small_dir)
    [stored] = spark.read.json(f"{path}-counts").collect()
    metrics = trips.refine_metrics_job(spark, small_dir).collect()
    assert stored.asDict() == {c: sum(r[c] for r in metrics) for c in stored.asDict()}
    assert stored.records_written == spark.read.parquet(path).count() > 0
