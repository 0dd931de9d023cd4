import datetime as dt

import pytest
from pyspark.sql import functions as F

from tierlake.plans import migration, telemetry

T0 = dt.datetime(2024, 1, 1)


def test_quarantine_rate_known_answer(spark):
    runs = spark.createDataFrame([("p", 10000, 500), ("q", 0, 3)], "pipeline_name string, rows_read long, rows_rejected long")
    got = {r.pipeline_name: r.quarantine_rate for r in telemetry.quarantine_rate(runs).collect()}
    assert got == {"p": 5.0, "q": 0.0}


def _points(spark, rows):
    return spark.createDataFrame(
        [(ts, name, v, txt, [], "h", ts) for ts, name, v, txt in rows],
        "ts timestamp, metric_name string, value double, value_text string, "
        "labels array<struct<key:string,value:string>>, source_host string, received_at timestamp")


def test_threshold_alerts_examples(spark):
    pts = _points(spark, [(T0, "replication_lag_seconds", 2.0, None), (T0, "replication_lag_seconds", 15.0, None),
                          (T0, "quality_score_percent", 65.0, None), (T0, "replication_lag_seconds", float("nan"), None),
                          (T0, "pipeline_status", None, "failed"), (T0, "pipeline_status", None, "FAILED"),
                          (T0, "unknown_metric", 1e9, None)])
    got = sorted((r.metric_name, r.severity, r.value) for r in
                 telemetry.threshold_alerts(pts, telemetry.alert_rules(spark)).collect())
    assert [(m, s) for m, s, _ in got] == [("pipeline_status", "CRITICAL"), ("quality_score_percent", "HIGH"),
                                           ("replication_lag_seconds", "HIGH")]


def test_sustained_alerts_match_brute_force(spark):
    step = dt.timedelta(seconds=100)
    vals = [5, 20, 30, 40, 50, 1, 20, 2, 20, 20, 20, 20]
    pts = _points(spark, [(T0 + i * step, "replication_lag_seconds", float(v), None) for i, v in enumerate(vals)])
    got = sorted((r.started_at, r.ended_at, r.samples, r.fired) for r in
                 telemetry.sustained_alerts(pts, telemetry.alert_rules(spark)).collect())
    expected, run = [], []
    for i, v in enumerate(vals + [0]):
        if v > 10:
            run.append(T0 + i * step)
        elif run:
            expected.append((run[0], run[-1], len(run), (run[-1] - run[0]).total_seconds() >= 300))
            run = []
    assert got == expected


def test_cost_known_answer(spark):
    pts = spark.createDataFrame(
        [(T0, "tb_scanned", 10.0, None, [{"key": "account", "value": "acme"}], "h", T0)] * 2,
        "ts timestamp, metric_name string, value double, value_text string, "
        "labels array<struct<key:string,value:string>>, source_host string, received_at timestamp")
    r = telemetry.cost_rollup(pts).first()
    assert r.daily_cost == 62.5 and r.monthly_estimate == 1875.0 and not r.warning


def test_slo_report_budget(spark):
    rows = [(f"r{i}", "p", T0 + dt.timedelta(minutes=i), T0 + dt.timedelta(minutes=i, seconds=10),
             "FAILED" if i == 0 else "success") for i in range(1000)]
    runs = spark.createDataFrame(rows, "run_id string, pipeline_name string, started_at timestamp, "
                                       "ended_at timestamp, status string")
    r = telemetry.slo_report(runs, as_of="2024-01-01 17:00:00").first()
    assert r.availability == 99.9 and r.availability_met and r.budget_remaining == 100.0
    assert r.mttr_min == 1.0


def test_convert_types_and_compatibility(spark):
    df = spark.createDataFrame([(1, 0, "a,b", T0), (2, 7, "", T0)],
                               "id bigint, is_shared tinyint, extras string, pickup_datetime timestamp")
    out = {r.id: r for r in migration.convert_types(df).collect()}
    assert out[1].is_shared is False and out[1].extras == ["a", "b"] and out[1].unfit_values == 0
    assert out[2].is_shared is None and out[2].extras == [] and out[2].unfit_values == 1
    cat = spark.createDataFrame(
        [("db", "t", "BASE TABLE", "InnoDB", "id", 1, "int", "auto_increment", None, None),
         ("db", "u", "BASE TABLE", "InnoDB", "id", 1, "int", "", None, None),
         ("db", "u", "BASE TABLE", "InnoDB", "x", 2, "int(10) unsigned zerofill", "", "ft", "FULLTEXT")],
        "database_name string, table_name string, table_type string, engine string, column_name string, "
        "ordinal_position int, column_type string, extra string, index_name string, index_type string")
    r = migration.compatibility_scores(cat).first()
    assert (r.tables, r.fulltext_indexes, r.zerofill_columns) == (2, 1, 1)
    assert r.score == 96.0 and r.effort_hours == 3.5


def test_chunked_copy_resumes_without_loss_or_repeats(spark, monkeypatch):
    from tierlake.operators import reconcile as rc
    from tierlake.session import run_folder

    src = spark.createDataFrame([(i, f"n{i}") for i in list(range(1, 120)) + [500, 9000]], "id bigint, name string")
    root, verify, waves = run_folder(spark, "copy-test"), rc.verify_chunks, []

    def stop_in_second_wave(*ledgers):
        waves.append(1)
        if len(waves) == 2:
            raise KeyboardInterrupt
        return verify(*ledgers)

    monkeypatch.setattr(rc, "verify_chunks", stop_in_second_wave)
    with pytest.raises(KeyboardInterrupt):
        migration.copy_in_chunks(spark, src, f"{root}/t", f"{root}/l", size=50, wave_chunks=2)
    assert {r.chunk_no for r in spark.read.parquet(f"{root}/l").collect()} == {0, 1}
    final = migration.copy_in_chunks(spark, src, f"{root}/t", f"{root}/l", size=50, wave_chunks=2)
    assert len(waves) == 5  # of four waves the finished one isn't copied again
    expected = rc.chunk_ledger(src, size=50)
    assert sorted(map(tuple, final.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    copied = spark.read.parquet(f"{root}/t").select("id", "name")
    assert copied.count() == src.count() and copied.exceptAll(src).count() == 0


def test_budget_alert_lasts_a_day(spark):
    hours = [(T0 + dt.timedelta(hours=h), "daily_spend_usd", 1e9, None) for h in (0, 12, 30)]
    found = telemetry.sustained_alerts(_points(spark, hours), telemetry.alert_rules(spark)).collect()
    assert [(r.samples, r.fired) for r in found] == [(3, True)]


def test_usage_without_an_account_is_skipped(spark):
    label = [("account", "a1")]
    rows = [(T0, "storage_gb", 10.0, None, label, "h", T0), (T0, "storage_gb", 99.0, None, [], "h", T0)]
    points = spark.createDataFrame(rows, "ts timestamp, metric_name string, value double, value_text string, "
                                   "labels array<struct<key:string,value:string>>, source_host string, received_at timestamp")
    assert [(r.account, r.storage_gb) for r in telemetry.cost_rollup(points).collect()] == [("a1", 10.0)]


RUNS = "run_id string, pipeline_name string, job_type string, started_at timestamp, ended_at timestamp, status string, rows_read long"


def test_runs_on_the_hour_and_runs_of_no_time(spark):
    runs = spark.createDataFrame([("r", "refine_trips", "pipeline", T0, T0, "SUCCESS", 5)], RUNS)
    [burn] = telemetry.rolling_slo_burn(runs).collect()
    assert burn.attainment_7d == 100.0 and burn.alert is None
    checks = {r.measure: (r.value, r.passed) for r in telemetry.run_target_checks(runs).collect()}
    assert checks == {"etl_throughput": (None, False), "spark_job_time": (0.0, True)}


def test_recovery_time_is_to_the_next_success(spark):
    at = lambda m: T0 + dt.timedelta(minutes=m)
    rows = [("p", 0, "FAILED"), ("p", 10, "FAILED"), ("p", 30, "SUCCESS"), ("p", 90, "SUCCESS"), ("p", 95, "FAILED")]
    runs = spark.createDataFrame([(str(m), p, "pipeline", at(m - 1), at(m), s, 1) for p, m, s in rows], RUNS)
    assert telemetry.slo_report(runs).first().mttr_min == 25.0


def test_recovery_can_take_days(spark):
    """The next success is days later, past a day without one; a success at the moment of failure doesn't count."""
    at = lambda day, minute: T0.replace(hour=0, minute=0) + dt.timedelta(days=day, minutes=minute)
    rows = [(0, 60, "FAILED"), (0, 60, "SUCCESS"), (1, 0, "FAILED"), (3, 60, "SUCCESS"), (3, 90, "SUCCESS"), (4, 0, "FAILED")]
    runs = spark.createDataFrame([(str(i), "p", "pipeline", at(d, m), at(d, m), s, 1) for i, (d, m, s) in enumerate(rows)]
                                 + [("x", "p", "pipeline", at(0, 0), None, "FAILED", 1)], RUNS)
    report = telemetry.slo_report(runs).first()
    assert (report.runs, report.ok, report.mttr_min) == (7, 3, (3 * 1440 + 2 * 1440 + 60) / 2)


def test_burn_rates_match_runs_counted_one_by_one(spark):
    start = dt.datetime(2024, 1, 1)
    runs = [(start + dt.timedelta(minutes=30 * i * (1 + i % 3)), "FAILED" if i % 7 == 0 else "SUCCESS") for i in range(400)]
    table = spark.createDataFrame([(str(i), "p", "pipeline", t, t, s, 1) for i, (t, s) in enumerate(runs)], RUNS)
    hour = dt.timedelta(hours=1)
    found = telemetry.rolling_slo_burn(table).collect()
    assert len(found) == len({t.replace(minute=0) for t, _ in runs})
    for row in found:
        end = row.hour_start + hour
        last = lambda hours: [s for t, s in runs if end - hours * hour < t <= end]
        rate = lambda status, hours, scale: pytest.approx(scale * last(hours).count(status) / len(last(hours))) if last(hours) else None
        assert (row.attainment_7d, row.attainment_30d) == (rate("SUCCESS", 168, 100), rate("SUCCESS", 720, 100))
        # a run on the hour starts its own hour, but ends the window of the one before
        assert (row.burn_1h, row.burn_6h) == (rate("FAILED", 1, 1000), rate("FAILED", 6, 1000))


def test_cutover_needs_tables(spark):
    v = spark.createDataFrame([], "passed boolean")
    lag = spark.createDataFrame([(1.0,)], "lag_seconds double")
    assert migration.cutover_readiness(v, lag).first().ready is False
    v = spark.createDataFrame([(True,)], "passed boolean")
    assert migration.cutover_readiness(v, lag).first().ready is True
