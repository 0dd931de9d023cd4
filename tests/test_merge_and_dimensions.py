import datetime as dt

import pytest
from pyspark.sql import functions as F

from tierlake.operators import dimensions as dims
from tierlake.operators.merge import DuplicateKeyError, assert_unique_keys, replay_upserts


def _sequential(rows_by_batch, keys, update):
    table = {}
    for batch in rows_by_batch:
        for r in batch:
            k = tuple(r[c] for c in keys)
            if k in table:
                table[k].update({c: r[c] for c in update})
            else:
                table[k] = dict(r)
    return sorted((tuple(sorted(v.items())) for v in table.values()), key=repr)


def test_replay_equals_one_by_one_and_is_idempotent(spark):
    batches = [
        [dict(b=1, k=1, m=10, f="x"), dict(b=1, k=2, m=20, f="y")],
        [dict(b=2, k=1, m=11, f="changed"), dict(b=2, k=3, m=30, f="z")],
        [dict(b=3, k=2, m=None, f="w")],
    ]
    flat = [r for b in batches for r in b]
    df = spark.createDataFrame(flat, "b int, k int, m int, f string")
    out = replay_upserts(df, ["k"], "b", ["m"]).select("k", "m", "f")
    got = sorted((tuple(sorted(r.asDict().items())) for r in out.collect()), key=repr)
    expected = _sequential([[{c: r[c] for c in ("k", "m", "f")} for r in b] for b in batches], ["k"], ["m"])
    assert got == expected
    again = replay_upserts(df.filter("b = 3"), ["k"], "b", ["m"], target=out)
    assert sorted(map(tuple, again.select("k", "m", "f").collect()), key=repr) == sorted(map(tuple, out.collect()), key=repr)


def test_null_keys_never_match(spark):
    df = spark.createDataFrame([(1, None, 1), (2, None, 2), (1, 5, 1), (2, 5, 9)], "b int, k int, v int")
    out = replay_upserts(df, ["k"], "b", ["v"], null_keys_never_match=True)
    assert out.filter("k is null").count() == 2
    assert out.filter("k = 5").first().v == 9


def test_repeated_keys_in_a_batch_are_refused(spark):
    df = spark.createDataFrame([(1, 1), (1, 1)], "b int, k int")
    with pytest.raises(DuplicateKeyError):
        assert_unique_keys(df, ["k"], "b")


def _scd2_sequential(spark, snapshots):
    """Reference: apply one type-2 merge per snapshot time."""
    schema = "vendor_id bigint, name string, effective_from timestamp, effective_to timestamp, is_current boolean"
    dim = spark.createDataFrame([], schema)
    times = sorted({r[2] for r in snapshots})
    for t in times:
        src = spark.createDataFrame(sorted({r[:2] for r in snapshots if r[2] == t}, key=repr),
                                    "vendor_id bigint, name string")
        dim = dims.scd2_merge(dim, src, ["vendor_id"], ["name"], F.lit(t).cast("timestamp"))
        dim = spark.createDataFrame(dim.collect(), schema)
    return dim


def test_snapshot_history_equals_sequential_merges(spark):
    t = [dt.datetime(2024, m, 1) for m in (1, 2, 3, 4)]
    snaps = [(1, "a", t[0]), (2, "b", t[0]), (1, "a", t[1]), (1, "a2", t[2]), (2, None, t[2]),
             (1, "a2", t[3]), (2, None, t[3]), (3, "c", t[3]), (1, "a2", t[3])]
    df = spark.createDataFrame(snaps, "vendor_id bigint, name string, snapshot_ts timestamp")
    hist = dims.scd2_from_snapshots(df, "vendor_id", ["name"], "snapshot_ts")
    got = sorted(((r.vendor_id, r.name, r.effective_from, r.effective_to, r.is_current) for r in hist.collect()),
                 key=repr)
    ref = _scd2_sequential(spark, snaps)
    expected = sorted(((r.vendor_id, r.name, r.effective_from, r.effective_to, r.is_current) for r in ref.collect()),
                      key=repr)
    assert got == expected
    assert hist.filter("is_current").groupBy("vendor_id").count().filter("count > 1").count() == 0


def test_effective_dated_ignores_unchanged_versions(spark):
    rows = [("s1", "n1", "A", dt.datetime(2024, 1, 1)), ("s2", "n1", "A", dt.datetime(2024, 2, 1)),
            ("s3", "n1", None, dt.datetime(2024, 3, 1)), ("s3", "n1", None, dt.datetime(2024, 3, 1))]
    df = spark.createDataFrame(rows, "sk string, nk string, seg string, start timestamp")
    h = dims.scd2_effective_dated(df, "nk", ["seg"], "start", ["start", "sk"]).orderBy("start").collect()
    assert [r.sk for r in h] == ["s1", "s3"]
    assert h[0]._end == dt.datetime(2024, 3, 1) and h[1]._end is None


def test_calendar_attributes(spark):
    d = dims.date_dimension(spark, start="2024-07-04", end="2024-07-07").orderBy("date_key").collect()
    assert d[0].date_key == 20240704 and d[0].is_holiday and d[0].day_name == "Thursday"
    assert d[3].day_of_week == 1 and d[3].is_weekend and d[3].week_of_year == 27
