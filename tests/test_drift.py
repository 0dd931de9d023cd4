"""Drift between landings, against plain Python."""

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tierlake.plans.drift import feature_drift, landing_feature_drift
from tierlake.plans.trips import refine_trips


def index(now, then):
    """The stability index of two lists of values, by its definition."""
    known = sorted(v for v in then if v is not None)
    edges = sorted({next(v for i, v in enumerate(known, 1) if 10 * i >= k * len(known)) for k in range(1, 10)}) if known else []
    place = lambda v: None if v is None else sum(edge < v for edge in edges)
    p, q = Counter(map(place, now)), Counter(map(place, then))
    share = lambda n, rows: max(n / len(rows), 0.0001)
    return sum((share(p[b], now) - share(q[b], then)) * math.log(share(p[b], now) / share(q[b], then)) for b in p | q)


def test_drift_of_known_values(spark):
    days = {1: [*range(20), None], 3: [*range(20), None], 4: [*range(10, 30)], 9: [None, None], 10: [float("nan"), 5]}
    rows = [(f"2024-01-{day:02d} 07:00:00", None if v is None else float(v), 1) for day, values in days.items() for v in values]
    trips = spark.createDataFrame(rows, "at string, x double, y int").withColumn("ingested_at", F.to_timestamp("at"))
    found = {(r.landing_date.day, r.feature): r for r in feature_drift(trips, ["x", "y"]).collect()}
    assert len(found) == 8
    for then, now in ((1, 3), (3, 4), (4, 9), (9, 10)):
        r = found[now, "x"]
        assert (r.baseline_date.day, r.rows, r.baseline_rows) == (then, len(days[now]), len(days[then]))
        assert math.isclose(r.psi, index(days[now], days[then]), abs_tol=1e-9) and r.drifted == (r.psi > 0.2)
        assert found[now, "y"].psi == 0
    assert found[3, "x"].psi == 0 and found[4, "x"].drifted


def test_drift_of_the_feed(spark, small_dir):
    values = defaultdict(list)
    for r in refine_trips(spark, small_dir).select(F.to_date("ingested_at").alias("day"), "trip_distance").collect():
        values[r.day].append(r.trip_distance)
    found = [r for r in landing_feature_drift(spark, small_dir).collect() if r.feature == "trip_distance"]
    assert sorted(r.landing_date for r in found) == sorted(values)[1:]
    for r in found:
        assert math.isclose(r.psi, index(values[r.landing_date], values[r.baseline_date]), abs_tol=1e-9)
