import pytest
from pyspark.sql import functions as F

from tierlake.operators import quality as q
from tierlake.plans.quality_runs import check_delivery, quality_reports
from tierlake.session import lake_folder


def test_not_null_and_range_known_answer(spark):
    df = spark.createDataFrame([(1, 10.0), (None, 5.0), (3, -1.0)], "id bigint, val double")
    res = {r.rule_name: r for r in q.run_suite(df, [q.Rule("id", "not_null"),
                                                    q.Rule("val", "range", min_value=0, max_value=100)]).collect()}
    assert res["id:not_null"].failed_records == 1
    assert res["val:range"].failed_records == 1
    assert res["id:not_null"].suite_passed is False
    assert res["id:not_null"].rows_failing_any == 2


def test_null_passes_range_and_allowed_values(spark):
    df = spark.createDataFrame([(None,), (2,), (9,)], "v int")
    rules = [q.Rule("v", "range", min_value=1, max_value=8), q.Rule("v", "allowed_values", allowed=(1, 2))]
    res = [r.failed_records for r in q.run_suite(df, rules).collect()]
    assert res == [1, 1]


def test_empty_input_passes(spark):
    df = spark.createDataFrame([], "v int")
    assert all(r.passed for r in q.run_suite(df, [q.Rule("v", "not_null")]).collect())


def test_profile_and_score_known_answer(spark):
    df = spark.createDataFrame([(1, "A"), (2, "B"), (3, "A")], "id bigint, category string")
    p = q.profile_table(df, "t").first()
    assert (p.row_count, p.column_count, p.duplicate_rows) == (3, 2, 0)
    s = q.quality_score(df, []).first()
    assert s.overall_score == 100.0 and s.grade == "A"


def test_profile_columns_counts_null_as_a_distinct_value(spark):
    df = spark.createDataFrame([(1, None), (1, "a"), (None, "a")], "n int, s string")
    rows = {r.column_name: r for r in q.profile_columns(df).collect()}
    assert rows["n"].distinct_count == 2 and rows["n"].null_count == 1
    assert rows["n"].min_value == 1.0 and rows["n"].mean_value == 1.0
    assert rows["s"].distinct_count == 2 and rows["s"].min_value is None


def test_quarantine_split_partitions_the_input(spark, odd_dir):
    from tierlake.tables import read_table

    feed = read_table(spark, odd_dir, "trip_feed")
    tagged = q.quarantine_split(feed, q.TRIP_RULES, "run-x", "2024-07-01 00:00:00")
    valid = tagged.filter(F.size("_failed_rules") == 0)
    bad = tagged.filter(F.size("_failed_rules") > 0)
    assert valid.count() + bad.count() == feed.count()
    assert bad.filter(F.col("_quarantined_at_utc").isNull()).count() == 0
    assert valid.filter(F.col("VendorID").isNull()).count() == 0
    assert tagged.filter(F.size("_failed_rules") != F.size("_error_codes")).count() == 0


def test_unique_counts_surplus_copies_with_null_as_a_value(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, "x"), (2, "x"), (2, "x"), (2, "x")], "a int, b string")
    r = q.check_unique(df, ["a", "b"], "k:unique", "a,b").first()
    assert r.failed_records == 3 and r.total_records == 6


def test_reference_rule_nulls_fail_and_parent_repeats_do_not_multiply(spark):
    child = spark.createDataFrame([(1,), (2,), (None,), (7,)], "c int")
    parent = spark.createDataFrame([(1,), (1,), (2,)], "p int")
    r = q.check_reference(child, "c", parent, "p").first()
    assert (r.total_records, r.failed_records) == (4, 2)


def test_schema_check_and_drift(spark):
    a = spark.createDataFrame([], "id int, name string").schema
    assert q.schema_check(a, a) == []
    batch = spark.createDataFrame([], "id bigint, new_col string").schema
    base = spark.createDataFrame([], "id int, missing_col string").schema
    changes = {r[0]: r[1] for r in q.schema_drift(batch, base)}
    assert changes == {"id": "type_changed", "missing_col": "removed", "new_col": "added"}
    moved = spark.createDataFrame([], "b string, a int").schema
    orig = spark.createDataFrame([], "a int, b string").schema
    assert {r[1] for r in q.schema_drift(moved, orig)} == {"reordered"}


def test_top_values_ties_and_nulls(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("a",), ("b",), (None,), ("c",)], "v string")
    got = [(r.rank, r.value, r.row_count) for r in q.top_values(df, ["v"], k=3).collect()]
    assert got == [(1, None, 2), (2, "a", 2), (3, "b", 2)]


def test_failed_row_samples_are_failing_rows(spark, odd_dir):
    import json

    from tierlake.tables import read_table

    feed = read_table(spark, odd_dir, "trip_feed")
    samples = q.failed_row_samples(feed, q.TRIP_RULES, k=3).collect()
    assert samples and all(r.sample_no <= 3 for r in samples)
    for r in samples:
        row = json.loads(r.row_json)
        if r.rule_name == "VendorID:allowed_values":
            assert row.get("VendorID") not in (1, 2)


def test_configured_suite_runs_uniqueness_with_the_other_rules(spark):
    df = spark.createDataFrame([(1, 5), (1, 50), (2, None), (None, 7), (None, 7)], "id int, v int")
    config = {"id": {"not_null": True, "unique": True}, "v": {"range": (6, None)}, "gone": {"unique": True}}
    found = {r.rule_name: (r.failed_records, r.passed, r.error_code) for r in q.run_configured_suite(df, config).collect()}
    assert found == {
        "id:not_null": (2, False, q.ERR_NULL_KEY),
        "id:unique": (2, False, q.ERR_DUPLICATE_KEY),
        "v:range": (1, False, q.ERR_RANGE_INVALID),
        "gone:unique": (5, False, q.ERR_DUPLICATE_KEY),
    }
    assert q.run_configured_suite(df, {"v": {"range": (None, 50)}, "id": {"range": (1, None)}}).first().suite_passed
    assert q.run_configured_suite(df, {}).collect() == []
    for wrong in ({"uniq": True}, {"unique": "yes"}):
        with pytest.raises(ValueError):
            q.configured_rules({"id": wrong})


def test_a_delivered_table_is_checked_by_its_configuration(spark):
    rows = [(1, 1, 5.0, 6.0), (1, 3, None, 1.0), (None, 1, -1.0, -2.0), (4, None, 2.0, 2.0)]
    table = spark.createDataFrame(rows, "id int, vendor int, fare double, total double")
    config = {"id": {"unique": True}, "vendor": {"allowed_values": (1, 2), "data_type": "INT"}, "fare": {"range": (0, None)}, "*": {"expression": "total >= fare"}}
    results, drift = check_delivery(table, config, table.drop("total").schema)
    found = results.collect()
    assert {r.rule_name: r.failed_records for r in found} == {
        "id:unique": 1, "vendor:allowed_values": 1, "vendor:data_type": 0, "fare:range": 1, "*:expression": 1}
    # 3 of 16 values are missing, no row repeats and one rule of five passes: 0.35 * 81.25 + 25 + 0.4 * 20
    assert {r[6:] for r in found} == {(False, 1, True, 61.44)}
    assert [(r.column_name, r.change) for r in drift.collect()] == [("total", "added")]


def test_reports_of_a_repeated_run_replace_its_earlier_ones(spark, small_dir):
    for run in ("first", "second", "first"):
        assert [r.execution_id for r in quality_reports(spark, small_dir, run).collect()] == [run]
    folder = lake_folder(spark, small_dir, "quality-reports")
    for name, rows in (("summary", 1), ("rules", len(q.TRIP_RULES))):
        stored = spark.read.json(f"{folder}/{name}").groupBy("execution_id").count().collect()
        assert {r["execution_id"]: r["count"] for r in stored} == {"first": rows, "second": rows}


def test_score_takes_the_rounded_duplicate_percentage(spark):
    rows = [(i,) for i in range(13)] + [(0,)]  # one in 14 is 7.142857 %, rounded to 7.14
    [score] = q.quality_score(spark.createDataFrame(rows, "n int"), rules=[]).collect()
    assert (score.completeness, score.uniqueness, score.validity, score.overall_score, score.grade) == (100.0, 92.86, 100.0, 98.22, "A")


def test_score_reads_the_rows_once_for_all_counts(spark, tmp_path):
    rows = [(1, 1, None), (1, 1, None), (1, 9, 2.0), (1, 2, 3.0), (2, 1, 2.0), (None, 1, 2.0)]
    spark.createDataFrame(rows, "day int, VendorID int, total_amount double").write.parquet(str(tmp_path / "rows"))
    score = q.quality_score(spark.read.parquet(str(tmp_path / "rows")), [q.Rule("VendorID", "allowed_values", allowed=(1, 2))], group_by=["day"])
    # counts of NULLs and failures together, and equal rows
    assert score._jdf.queryExecution().executedPlan().toString().count("FileScan") == 2
    found = {r.day: (r.completeness, r.uniqueness, r.validity, r.overall_score) for r in score.collect()}
    assert found == {1: (75.0, 75.0, 0.0, 45.0), 2: (100.0, 100.0, 100.0, 100.0)}


def test_equal_rows_are_found_whatever_their_types(spark):
    """NULLs count by their column, both zeros are equal, and so are NaNs."""
    rows = [("a", None, 0.0, {"k": 1, "l": 2}), (None, "a", 0.0, {"k": 1}), ("a", None, -0.0, {"l": 2, "k": 1}),
            (None, None, float("nan"), None), (None, None, float("nan"), None), (None, None, None, None)]
    df = spark.createDataFrame(rows, "a string, `b.c` string, x double, m map<string,int>")
    profile = q.profile_table(df, "t").first()
    assert (profile.row_count, profile.duplicate_rows) == (6, 2)
