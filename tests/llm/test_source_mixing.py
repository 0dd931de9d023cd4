"""Mixing sources to target weights, against a plain queue and by its own laws."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tierlake.llm.running_totals import running_totals
from tierlake.llm.source_mixing import in_mixed_order, mix_sources


@pytest.fixture(autouse=True)
def many_ranges(spark):
    """Keeps small ranges apart, as large ones are."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def plain_targets(sizes, weights, budget, most):
    full, targets = set(), {}
    while True:
        rest = budget - sum(most * sizes[s] for s in full)
        free = sum(weights[s] for s in sizes if s not in full)
        targets = {s: most * sizes[s] if s in full else rest * weights[s] / free for s in sizes}
        above = {s for s in sizes if targets[s] > most * sizes[s]}
        if not above:
            return targets
        full |= above


def test_running_totals_follow_the_order(spark):
    rows = [(i * 7919 % 1000, i % 5) for i in range(1000)]
    found = running_totals(spark.createDataFrame(rows, "at long, n long").repartition(7), [F.col("at")], "n").collect()
    total, expected = 0, {}
    for at, n in sorted(rows):
        total += n
        expected[at] = total
    assert {r["at"]: r["total"] for r in found} == expected
    assert running_totals(spark.createDataFrame([], "at long, n long"), [F.col("at")], "n").collect() == []


def test_sources_reach_their_targets(spark):
    rows = [(i, "big", 1 + i % 30, "x") for i in range(6000)]
    rows += [(10_000 + i, "small", 1 + i % 7, "x") for i in range(300)]
    rows += [(20_000 + i, "tiny", 5, None) for i in range(20)] + [(30_000 + i, None, 3, "x") for i in range(500)]
    rows += [(40_000, "empty", 0, "x"), (40_001, "big", None, "x"), (None, "big", 4, "x"), (5, "big", 6, "x"), (5, "big", 6, "x")]
    weights = {"big": 1, "small": 2, "tiny": 3, None: 1, "empty": 1}
    records = spark.createDataFrame(rows, "doc_id long, source string, words long, target string")
    shares = spark.createDataFrame(list(weights.items()), "source string, weight int")
    found = mix_sources(records.repartition(5), shares, ["doc_id"], size="words").collect()
    sizes = defaultdict(int)
    for _, source, n, _ in rows:
        sizes[source] += n or 0
    targets = plain_targets(sizes, weights, sum(sizes.values()), 3)
    taken = Counter()
    for r in found:
        assert r.source_size == sizes[r.record.source] and abs(r.target - targets[r.record.source]) < 1e-6
        assert len(r.finish_times) <= 3 and r.finish_times == sorted(r.finish_times)
        taken[r.record.source] += r.size * len(r.finish_times)
    assert len(found) == len(rows) and all(abs(taken[s] - targets[s]) <= 31 for s in sizes)
    assert targets["tiny"] == 300 == taken["tiny"]  # three times its size, the rest is shared
    again = mix_sources(records.repartition(3), shares, ["doc_id"], size="words").collect()
    times = lambda rows: Counter((r.record, tuple(r.finish_times)) for r in rows)
    assert times(again) == times(found)


def test_mixed_order_keeps_the_proportions_throughout(spark):
    rows = [(i, "ab"[i % 2], 10) for i in range(4000)]
    shares = spark.createDataFrame([("a", 1), ("b", 3)], "source string, weight int")
    records = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mix_sources(records, shares, ["doc_id"], budget=10_000)
    order = [r.record.source for r in in_mixed_order(mixed).collect()]
    assert len(order) == 1000
    assert all(abs(order[i : i + 100].count("b") - 75) <= 1 for i in range(0, 1000, 100))
    assert mix_sources(records.where("false"), shares, ["doc_id"]).collect() == []
    assert all(r.finish_times == [] for r in mix_sources(records, shares, ["doc_id"], budget=0).collect())
