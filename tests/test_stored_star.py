"""The stored star and repeatable merges."""

import pytest
from pyspark.sql import functions as F

from tierlake.operators.dimensions import scd1_merge
from tierlake.operators.merge import upsert_partitions
from tierlake.operators.quality import Rule, failed_row_samples
from tierlake.plans import analytics, warehouse
from tierlake.session import run_folder
from tierlake.sources.files import write_csv_feed
from tierlake.streaming.changes import merge_state


def test_merging_an_older_batch_again_changes_nothing(spark):
    old = spark.createDataFrame([(1, "d", 20, "20240101"), (2, "d", 5, "20240101")], "k int, day string, amount int, batch_id string")
    new = spark.createDataFrame([(1, "d", 10, "20240102")], old.schema)
    path, seq = f"{run_folder(spark, 'merge')}/t", F.to_date("batch_id", "yyyyMMdd")
    load = lambda b: upsert_partitions(spark, path, b.withColumn("seq", seq), ["k", "day"], "seq", ["amount", "batch_id"], "day", target_order=seq)
    stored = lambda: sorted((r.k, r.amount) for r in spark.read.parquet(path).collect())
    for batch in (old, new, old, new, old):
        load(batch)
    assert stored() == [(1, 10), (2, 5)]


def test_the_second_view_builds_nothing(spark, small_dir, monkeypatch):
    first = analytics.revenue_summary_job(spark, small_dir).collect()
    monkeypatch.setattr(warehouse, "merge_new_days", lambda *a: pytest.fail("merged again"))
    assert analytics.revenue_summary_job(spark, small_dir).count() == len(first) > 0
    fact = warehouse.open_warehouse(spark, small_dir).fact(spark)
    mart = analytics.executive_mart_job(spark, small_dir)
    assert mart.select("trip_date").distinct().count() == fact.select("trip_date").distinct().count()


def test_a_failed_read_of_the_state_leaves_it_alone(spark):
    path = f"{run_folder(spark, 'state')}/broken"
    spark.range(3).write.parquet(path)  # state without the columns that a merge needs
    log = spark.createDataFrame([(1, "INSERT", 1)], "change_seq long, op string, row_key long").withColumns(
        {c: F.lit(None).cast("int") for c in ("vendor_id", "pickup_location_id", "fare_amount", "total_amount", "pickup_datetime")})
    with pytest.raises(Exception, match="bucket"):
        merge_state(spark, path, log)
    assert spark.read.parquet(path).count() == 3


def test_rules_on_whole_rows_and_samples_with_nulls(spark):
    rows = spark.createDataFrame([(1, 2), (3, None), (5, 4)], "a int, b int")
    rule = Rule("*", "expression", expression="a < b")
    assert rows.filter(rule.fails(rows)).count() == 1
    [sample] = failed_row_samples(rows, [Rule("b", "not_null")]).collect()
    assert '"b":null' in sample.row_json


def test_new_type_one_members_are_current(spark):
    dim = spark.createDataFrame([(1, "x", True)], "code int, name string, is_current boolean")
    merged = scd1_merge(dim, spark.createDataFrame([(1, "y"), (2, "z")], "code int, name string"), ["code"], ["name"])
    assert sorted(map(tuple, merged.collect())) == [(1, "y", True), (2, "z", True)]


def test_csv_feeds_keep_blanks(spark):
    path = run_folder(spark, "csv")
    write_csv_feed(spark.createDataFrame([(" 2024-01-01 ",)], "t string"), path)
    assert " 2024-01-01 " in [r.value for r in spark.read.text(path).collect()]
