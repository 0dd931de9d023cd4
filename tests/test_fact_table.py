"""Loading single days into the stored fact table, and taking them back."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from small_lake import trip, write_lake
from tierlake.operators.merge import DuplicateKeyError, replay_upserts
from tierlake.plans import daily_load, warehouse as wh
from tierlake.plans.fact_table import BATCH, FACT_COLUMNS, FACT_KEY, FACT_UPDATE_COLUMNS, FactTable
from tierlake.session import run_folder
from tierlake.tables import read_table

DAYS = [date(2024, 3, d) for d in (1, 2, 4)]


def first_days():
    return [
        trip("02-28 10:00", "03-01", total=10.0, tip=1.0), trip("03-01 01:00", "03-01", total=20.0),
        trip("02-28 10:00", "03-02", total=11.0, tip=2.0, minutes=40), trip("03-02 03:00", "03-02", total=30.0, payload="bad"),
        trip("03-02 05:00", "03-02", total=40.0),
    ]


def last_day():
    return [trip("03-01 01:00", "03-04", total=25.0, tip=None), trip("03-03 09:00", "03-04", total=50.0), trip("02-28 10:00", "03-04", total=12.0, tip=3.0)]


def facts(df):
    return sorted(map(tuple, df.select(*FACT_COLUMNS).collect()))


def totals(df):
    return sorted((str(r.pickup_datetime), float(r.total_amount), r.batch_id) for r in df.collect())


def replayed(spark, folder, without=None):
    """All landing days merged in one pass over the whole feed."""
    feed, manifests = read_table(spark, folder, "trip_feed"), read_table(spark, folder, "feed_manifests")
    if without:
        feed = feed.where(F.to_date("ingested_at") != F.lit(without))
    batches = wh.batch_fact_rows(wh.batch_silver(feed, manifests), wh.master_dimensions(spark, folder), wh.batch_scores(feed))
    return replay_upserts(batches, FACT_KEY, BATCH, FACT_UPDATE_COLUMNS)


def test_a_new_day_is_merged_into_the_stored_table(spark, monkeypatch):
    folder = write_lake(spark, first_days(), failed={"bad"})
    assert totals(wh.merge_trip_fact(spark, folder)) == [
        ("2024-02-28 10:00:00", 11.0, "20240302"), ("2024-03-01 01:00:00", 20.0, "20240301"), ("2024-03-02 05:00:00", 40.0, "20240302")]
    files = lambda: {f for f in wh.open_fact_table(spark, folder).rows().inputFiles() if "trip_date=2024-03-02" in f}
    untouched = files()
    write_lake(spark, first_days() + last_day(), folder, failed={"bad"})
    cleaned, silver = [], wh.batch_silver
    monkeypatch.setattr(wh, "batch_silver", lambda feed, manifests: cleaned.append(feed.count()) or silver(feed, manifests))
    report = {str(r.trip_date): r for r in daily_load.merge_trip_day(spark, folder).collect()}
    assert len(report) == 3 and (report["2024-03-03"].change, report["2024-03-03"].old_batch_id) == ("inserted", None)
    old = report["2024-02-28"]
    assert (old.change, old.old_batch_id, old.old_tip_amount, old.old_total_amount, old.new_tip_amount, old.new_total_amount) == ("updated", "20240302", 2, 11, 3, 12)
    assert report["2024-03-01"].new_tip_amount is None
    fact = wh.merge_trip_fact(spark, folder)
    assert cleaned == [3] and files() == untouched  # no trips of earlier days, and no other dates
    assert facts(fact) == facts(replayed(spark, folder))
    assert fact.where("trip_date = '2024-02-28'").first().dropoff_datetime.minute == 30  # as first delivered
    again = daily_load.merge_trip_day(spark, folder)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, report.values()))


def test_reports_of_days_that_came_with_a_backlog(spark):
    folder = write_lake(spark, first_days() + last_day(), failed={"bad"})
    wh.merge_trip_fact(spark, folder)
    report = daily_load.merge_trip_day(spark, folder, DAYS[1]).collect()
    assert sorted((str(r.trip_date), r.change, r.old_total_amount, r.new_total_amount) for r in report) == [
        ("2024-02-28", "updated", 10, 11), ("2024-03-02", "inserted", None, 40)]
    audit = {r.batch_id: (r.raw_rows, r.rows_read, r.rows_inserted, r.rows_updated, r.rows_rejected) for r in wh.load_audit_job(spark, folder).collect()}
    assert audit == {"20240301": (2, 2, 2, 0, 0), "20240302": (3, 2, 1, 1, 1), "20240304": (3, 3, 1, 2, 0)}


def test_days_can_come_late_or_again(spark):
    folder = write_lake(spark, first_days() + last_day(), failed={"bad"})
    feed, manifests = read_table(spark, folder, "trip_feed"), read_table(spark, folder, "feed_manifests")
    batches = wh.batch_fact_rows(wh.batch_silver(feed, manifests), wh.master_dimensions(spark, folder), wh.batch_scores(feed))
    of = lambda day: batches.where(F.col(BATCH) == F.lit(day))
    table = FactTable(spark, run_folder(spark, "fact"))
    table.merge(of(DAYS[2]), {DAYS[2]: "a"})
    table.merge(of(DAYS[0]), {DAYS[0]: "b"})
    table.merge(of(DAYS[1]), {DAYS[1]: "c"})
    assert facts(table.rows()) == facts(replayed(spark, folder))
    assert table.pending({DAYS[0]: "b", DAYS[1]: "new"}) == {DAYS[1]: "new"}
    table.merge(of(DAYS[1]).where("false"), {DAYS[1]: "new"})  # delivered again, without trips
    assert facts(table.rows()) == facts(replayed(spark, folder, without=DAYS[1]))
    with pytest.raises(DuplicateKeyError):
        table.merge(of(DAYS[0]).union(of(DAYS[0])), {DAYS[0]: "d"})


def test_withdrawing_a_day(spark, small_dir):
    folder = write_lake(spark, first_days() + last_day(), failed={"bad"})
    report = {str(r.trip_date): r for r in daily_load.withdraw_landing(spark, folder).collect()}
    assert {d: (r.change, r.old_total_amount, r.new_total_amount) for d, r in report.items()} == {"2024-03-02": ("removed", 40, None)}
    wh.merge_trip_fact(spark, small_dir)
    source = wh.open_fact_table(spark, small_dir)
    day = source.last_day(before=source.last_day())
    table = source.copy(run_folder(spark, "withdrawn"))
    before, changed = facts(table.rows()), table.withdraw(day)
    after = facts(table.rows())
    assert after == facts(replayed(spark, small_dir, without=day))
    assert changed.count() == len(set(before) - set(after)) > 0
    assert table.withdraw(day).count() == 0 and facts(table.rows()) == after
    table.merge(source.deliveries().where(F.col(BATCH) == F.lit(day)), {day: "again"})
    assert facts(table.rows()) == before


def test_the_second_run_of_the_daily_flow_changes_nothing(spark):
    bad_day = [trip("03-04 09:00", "03-05", vendor=9, passengers=0, distance=600.0), trip("03-04 10:00", "03-05", vendor=None, pay=7)]
    folder = write_lake(spark, first_days() + last_day() + bad_day, failed={"bad"})
    root = run_folder(spark, "daily")
    table = daily_load.run_daily_loads(spark, folder, root)
    gate = {str(r.landing_date): (r.loaded, r.overall_score) for r in spark.read.parquet(f"{root}/gate").collect()}
    # one of 30 columns, Trip_Id, is NULL throughout; the last day breaks five of six rules
    assert gate == {"2024-03-01": (True, 98.83), "2024-03-02": (True, 98.83), "2024-03-04": (True, 98.06), "2024-03-05": (False, 64.92)}
    files, rows = set(table.rows().inputFiles()), facts(table.rows())
    mart = daily_load.stored_mart(table.rows(), root, "executive_mart")
    assert sorted((str(r.trip_date), r.daily_trips, float(r.gross_revenue)) for r in mart.collect()) == [
        ("2024-02-28", 1, 12.0), ("2024-03-01", 1, 25.0), ("2024-03-02", 1, 40.0), ("2024-03-03", 1, 50.0)]
    again = daily_load.run_daily_loads(spark, folder, root)
    assert set(again.rows().inputFiles()) == files and facts(again.rows()) == rows


def test_refused_days_are_recovered(spark):
    bad_day = [trip("03-04 09:00", "03-05", vendor=9, passengers=0, distance=600.0), trip("03-04 10:00", "03-05", vendor=None, pay=7),
               trip("03-04 11:00", "03-05", total=8.0), trip("03-01 01:00", "03-05", total=26.0)]
    folder = write_lake(spark, first_days() + last_day() + bad_day, failed={"bad"})
    root = run_folder(spark, "daily")
    table = daily_load.run_daily_loads(spark, folder, root, threshold=80.0)
    assert date(2024, 3, 5) not in {r[0] for r in table.deliveries().select(BATCH).distinct().collect()}
    [report] = daily_load.reload_refused(spark, folder, root).collect()
    assert (str(report.landing_date), report.batch_rows, report.quarantined_rows, report.loaded, report.rows_inserted, report.rows_updated) == ("2024-03-05", 4, 2, True, 1, 1)
    assert report.score_before < 80 < report.score_after
    assert {("2024-03-01 01:00:00", 26.0, "20240305"), ("2024-03-04 11:00:00", 8.0, "20240305")} < set(totals(table.rows()))
    mart = daily_load.stored_mart(table.rows(), root, "executive_mart")
    assert {str(r.trip_date): float(r.gross_revenue) for r in mart.collect()}["2024-03-04"] == 8.0
    assert spark.read.parquet(f"{root}/reload_quarantine").count() == 2
    before = facts(table.rows())
    assert daily_load.reload_refused(spark, folder, root).collect() == [report] and facts(table.rows()) == before


def test_a_merge_result_is_written_by_date_without_a_further_shuffle(spark, tmp_path):
    old = spark.createDataFrame([("a", date(2024, 3, 1), 1, 1), ("b", date(2024, 3, 2), 2, 1)], "k string, day date, amount int, n int")
    new = old.replace(1, 5, ["amount"]).withColumn("n", F.lit(2))
    merged = replay_upserts(new, ["day", "k"], "n", ["amount"], target=old.drop("n"), sort_by_keys=True)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "rangepartitioning(day" in plan
    assert sorted((r.k, r.amount) for r in merged.collect()) == [("a", 5), ("b", 2)]


def test_loads_score_the_raw_rows_once(spark, monkeypatch):
    folder, read, merge = write_lake(spark, first_days(), failed={"bad"}), [], FactTable.merge
    monkeypatch.setattr(FactTable, "merge", lambda table, batches, *a, **k: read.extend(batches.inputFiles()) or merge(table, batches, *a, **k))
    daily_load.run_daily_loads(spark, folder, run_folder(spark, "daily"))
    assert read and not [f for f in read if "/landing/rows/" in f]


def test_a_backlog_is_merged_in_one_pass_without_moving_fact_rows_first(spark, monkeypatch):
    folder, merged, merge = write_lake(spark, first_days() + last_day(), failed={"bad"}), [], FactTable.merge

    def watched(table, batches, digests, **options):
        merged.append((sorted(digests), batches._jdf.queryExecution().executedPlan().toString()))
        return merge(table, batches, digests, **options)

    monkeypatch.setattr(FactTable, "merge", watched)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more riders than can be broadcast
    try:
        fact = wh.merge_trip_fact(spark, folder)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    [(days, plan)] = merged
    assert days == DAYS and "hashpartitioning(customer_id" not in plan
    assert facts(fact) == facts(replayed(spark, folder))
    assert all(f.endswith(".zstd.parquet") for f in fact.inputFiles())
