"""Analytics over pipeline telemetry: metric snapshots, alerts, service
objectives, burn rates, cost, growth, run targets and trace spans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.tables import read_table

# --------------------------------------------------------------------------- metrics


def metric_snapshot(points: DataFrame) -> DataFrame:
    """Latest sample per metric name: greatest ts, then received_at, then
    value_text, then value (NULL lowest, NaN above every number)."""
    best = points.groupBy("metric_name").agg(
        F.max(F.struct("ts", "received_at", "value_text", "value")).alias("m"))
    return best.select("metric_name", F.col("m.ts").alias("ts"), F.col("m.value").alias("value"),
                       F.col("m.value_text").alias("value_text"))


#: Alert rules: (metric name, severity, comparison, numeric threshold, status text).
ALERT_RULES = [
    ("pipeline_status", "CRITICAL", "==", None, "FAILED"),
    ("spark_job_status", "CRITICAL", "==", None, "FAILED"),
    ("deploy_status", "CRITICAL", "==", None, "FAILED"),
    ("warehouse_job_status", "HIGH", "==", None, "FAILED"),
    ("replication_lag_seconds", "HIGH", ">", 10.0, None),
    ("quality_score_percent", "HIGH", "<", 70.0, None),
    ("quarantine_rate_percent", "MEDIUM", ">", 10.0, None),
    ("daily_spend_usd", "MEDIUM", ">", 150.0, None),
]
#: How long a breach must last before it fires, in seconds (others: 0).
ALERT_DURATIONS = {"replication_lag_seconds": 300, "quarantine_rate_percent": 60, "daily_spend_usd": 86400}


def alert_rules(spark: SparkSession) -> DataFrame:
    rules = spark.createDataFrame(
        ALERT_RULES, "metric_name string, severity string, op string, threshold double, text string")
    durations = F.create_map(*[x for k, v in ALERT_DURATIONS.items() for x in (F.lit(k), F.lit(v))])
    return rules.withColumn("duration_s", F.coalesce(durations[F.col("metric_name")], F.lit(0)))


def breaches(points: DataFrame, rules: DataFrame) -> Column:
    """True where a sample breaches its rule.  Status rules compare text
    exactly; numeric rules compare strictly and never fire on NULL or NaN."""
    v = F.col("value")
    number = v.isNotNull() & ~F.isnan(v)
    return F.coalesce(
        F.when(F.col("op") == "==", F.col("value_text") == F.col("text"))
        .when(F.col("op") == ">", number & (v > F.col("threshold")))
        .when(F.col("op") == "<", number & (v < F.col("threshold"))),
        F.lit(False),
    )


def threshold_alerts(points: DataFrame, rules: DataFrame) -> DataFrame:
    """Every sample that fires, with its severity.  The rule table is a fixed
    handful of rows and is broadcast; the comparison is a residual filter."""
    j = points.join(F.broadcast(rules), "metric_name")
    return j.filter(breaches(j, rules)).select("ts", "metric_name", "severity", "value", "value_text")


def blocked_running_max(df: DataFrame, keys: list[str], order: str, value: str, block: Column, name: str) -> DataFrame:
    """Running max of ``value`` per ``keys`` in ``order``, computed per
    (keys, block) with per-block offsets, so a key holding most rows is still
    spread over many tasks.  Only the small per-block maxima get a window per key."""
    b = df.withColumn("_blk", block)
    per_block = b.groupBy(*keys, "_blk").agg(F.max(value).alias("_bmax"))
    prev = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.withColumn("_off", F.max("_bmax").over(prev)).drop("_bmax")
    within = Window.partitionBy(*keys, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        b.join(offsets, [*keys, "_blk"])
        .withColumn(name, F.greatest(F.col("_off"), F.max(value).over(within)))
        .drop("_blk", "_off")
    )


def sustained_alerts(points: DataFrame, rules: DataFrame) -> DataFrame:
    """Breach episodes per metric: maximal runs of consecutive breaching
    sample times; an episode fires once it has lasted the rule's duration."""
    j = points.join(F.broadcast(rules), "metric_name")
    times = j.groupBy("metric_name", "ts").agg(
        F.bool_or(breaches(j, rules)).alias("breach"),
        F.first("severity").alias("severity"), F.first("duration_s").alias("duration_s"))
    marked = times.withColumn("_ok_ts", F.when(~F.col("breach"), F.col("ts")))
    runs = blocked_running_max(marked, ["metric_name"], "ts", "_ok_ts", F.to_date("ts"), "_last_ok")
    episodes = runs.filter("breach").groupBy("metric_name", "_last_ok").agg(
        F.first("severity").alias("severity"), F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"),
        F.count(F.lit(1)).cast("bigint").alias("samples"), F.first("duration_s").alias("duration_s"))
    lasted = F.unix_micros("ended_at") - F.unix_micros("started_at")
    return episodes.select(
        "metric_name", "severity", "started_at", "ended_at", "samples",
        (lasted >= F.col("duration_s").cast("bigint") * 1000000).alias("fired"))


# --------------------------------------------------------------------------- runs


def _status(c: str = "status") -> Column:
    return F.upper(F.trim(F.col(c)))


def quarantine_rate(runs: DataFrame) -> DataFrame:
    g = runs.groupBy("pipeline_name").agg(
        F.sum("rows_read").cast("bigint").alias("processed"), F.sum("rows_rejected").cast("bigint").alias("rejected"))
    return g.withColumn("quarantine_rate", F.when(
        F.col("processed") > 0, F.round(F.col("rejected") / F.col("processed") * 100.0, 2)).otherwise(F.lit(0.0)))


AS_OF = "2024-07-01 00:00:00"


def slo_report(runs: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Availability, latency, freshness, recovery time and error budget per pipeline."""
    st = _status()
    done = runs.filter(st != "RUNNING").withColumn("_st", st)
    secs = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / 1e6
    end_us = F.unix_micros("ended_at")
    # The next success after a failure is one of the same day or the first of a later
    # day, so no task needs all runs of a pipeline.  Windows read backwards: their frame
    # grows and each run is added once.
    done = done.withColumn("_day", F.to_date("ended_at"))
    ok_us = F.when(F.col("_st") == "SUCCESS", end_us)
    since = lambda keys, order: Window.partitionBy(*keys).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    days = done.where(F.col("_day").isNotNull()).groupBy("pipeline_name", "_day").agg(F.min(ok_us).alias("_first_ok"))
    days = days.select("pipeline_name", "_day", F.min("_first_ok").over(since(["pipeline_name"], -F.unix_date("_day"))).alias("_later_ok"))
    nxt = F.coalesce(F.min(ok_us).over(since(["pipeline_name", "_day"], -end_us)), "_later_ok")
    with_next = done.join(days, ["pipeline_name", "_day"], "left").withColumn(
        "_next_ok", F.when((F.col("_st") == "FAILED") & F.col("ended_at").isNotNull(), nxt))
    g = with_next.groupBy("pipeline_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("_st") == "SUCCESS").alias("ok"),
        F.avg(secs).alias("mean_latency_s"),
        F.max(F.when(F.col("_st") == "SUCCESS", F.col("ended_at"))).alias("_last_ok"),
        F.avg((F.col("_next_ok") - end_us) / 6e7).alias("mttr_min"),
    )
    avail = F.round(F.col("ok") / F.greatest(F.lit(1), F.col("runs")) * 100.0, 2)
    fresh = (F.unix_micros(F.to_timestamp(F.lit(as_of))) - F.unix_micros("_last_ok")) / 6e7
    out = g.withColumn("availability", avail).withColumn("freshness_min", fresh)
    consumed = F.greatest(F.lit(0.0), 99.9 - F.col("availability"))
    return out.select(
        "pipeline_name", F.col("runs").cast("bigint").alias("runs"), F.col("ok").cast("bigint").alias("ok"),
        "availability", (F.col("availability") >= 99.9).alias("availability_met"),
        (F.col("availability") >= 99.5).alias("success_met"),
        "mean_latency_s", (F.col("mean_latency_s") <= 300).alias("latency_met"),
        "freshness_min", (F.col("freshness_min") <= 60).alias("freshness_met"),
        "mttr_min", F.coalesce(F.col("mttr_min") <= 15, F.lit(True)).alias("mttr_met"),
        consumed.alias("budget_consumed"),
        F.greatest(F.lit(0.0), 100.0 - consumed / 0.1 * 100.0).alias("budget_remaining"),
    )


def rolling_slo_burn(runs: DataFrame, objective: float = 99.9) -> DataFrame:
    """Per pipeline and UTC hour with a finished run: attainment over the
    trailing 7 and 30 days and burn rates over the trailing 1 and 6 hours, each
    window ending at (and including) the hour's end.

    Windows are whole hours long, so runs are summed by hour first; a run on the hour
    belongs to the one it ends."""
    budget = (100.0 - objective) / 100.0
    st = _status()
    fin = runs.filter(st != "RUNNING").select(
        "pipeline_name", F.unix_micros("started_at").alias("t"),
        (st == "SUCCESS").cast("int").alias("ok"), (st == "FAILED").cast("int").alias("bad"), F.lit(1).alias("n"),
        F.lit(0).alias("probe"))
    hour_end = F.col("t") + F.pmod(-F.col("t"), F.lit(3600000000))
    by_hour = fin.groupBy("pipeline_name", hour_end.alias("t")).agg(
        F.sum("ok").alias("ok"), F.sum("bad").alias("bad"), F.sum("n").alias("n"), F.lit(0).alias("probe"))
    hours = fin.select("pipeline_name", ((F.floor(F.col("t") / 3600000000) + 1) * 3600000000).cast("bigint").alias("t")).distinct()
    probes = hours.select("pipeline_name", "t", F.lit(0).cast("bigint").alias("ok"), F.lit(0).cast("bigint").alias("bad"),
                          F.lit(0).cast("bigint").alias("n"), F.lit(1).alias("probe"))
    rows = by_hour.unionByName(probes)

    def trailing(us: int) -> Window:
        return Window.partitionBy("pipeline_name").orderBy("t").rangeBetween(-(us - 1), 0)

    day, hour = 86400 * 1000000, 3600 * 1000000
    sums = {}
    for label, span in (("7d", 7 * day), ("30d", 30 * day), ("1h", hour), ("6h", 6 * hour)):
        w = trailing(span)
        sums[f"ok_{label}"] = F.sum("ok").over(w)
        sums[f"bad_{label}"] = F.sum("bad").over(w)
        sums[f"n_{label}"] = F.sum("n").over(w)
    framed = rows.withColumns(sums).filter(F.col("probe") == 1)
    b1 = F.try_divide("bad_1h", "n_1h") / budget
    b6 = F.try_divide("bad_6h", "n_6h") / budget
    return framed.select(
        "pipeline_name",
        F.timestamp_micros(F.col("t") - hour).alias("hour_start"),
        (F.try_divide("ok_7d", "n_7d") * 100.0).alias("attainment_7d"),
        (F.try_divide("ok_30d", "n_30d") * 100.0).alias("attainment_30d"),
        b1.alias("burn_1h"), b6.alias("burn_6h"),
    ).withColumn("alert", F.when(F.col("burn_1h") >= 14.4, "critical").when(F.col("burn_6h") >= 6.0, "high"))


#: Unit prices of the platform's usage figures.
COST_RATES = {
    "tb_scanned": 6.25,
    "compute_vcpu_hours": 0.0475,
    "storage_gb": 0.02 / 30,
    "db_vcpu_hours": 0.088 / 30,
    "egress_gb": 0.12,
}
MONTHLY_WARNING = 5000.0


def cost_rollup(points: DataFrame) -> DataFrame:
    """Daily cost per account from usage samples, with a monthly estimate."""
    usage = points.filter(F.col("metric_name").isin(list(COST_RATES))).distinct()
    account = F.get(F.filter("labels", lambda x: x["key"] == "account"), F.lit(0))["value"]
    usable = usage.withColumn("account", account).filter(
        F.col("account").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value"))
    daily = usable.groupBy("account", F.to_date("ts").alias("usage_date")).agg(
        *[F.coalesce(F.sum(F.when(F.col("metric_name") == m, F.col("value"))), F.lit(0.0)).alias(m) for m in COST_RATES])
    cost = sum((F.col(m) * r for m, r in COST_RATES.items()), F.lit(0.0))
    return daily.withColumn("daily_cost", cost).withColumn("monthly_estimate", F.col("daily_cost") * 30).withColumn(
        "warning", F.col("monthly_estimate") >= MONTHLY_WARNING)


def growth_projection(manifests: DataFrame, month_start: str = "2024-06-01", rate: float = 0.05,
                      horizons: tuple[int, ...] = (12, 36)) -> DataFrame:
    """Per landed dataset: the month's volume (each payload once, its largest
    size) projected over the horizons at a compound monthly growth rate."""
    ts = F.to_timestamp("timestamp_utc")
    start = F.to_timestamp(F.lit(month_start))
    in_month = (ts >= start) & (ts < F.add_months(start, 1).cast("timestamp"))
    datasets = manifests.select("source", "entity").distinct()
    sized = manifests.filter(in_month).groupBy("source", "entity", "payload_uri").agg(F.max("payload_bytes").alias("b"))
    vol = sized.groupBy("source", "entity").agg((F.sum("b") / 1e12).alias("current_tb"))
    cur = datasets.join(vol, ["source", "entity"], "left").na.fill(0.0, ["current_tb"])
    hz = cur.sparkSession.createDataFrame([(h,) for h in horizons], "horizon_months int")
    factor = F.pow(F.lit(1.0 + rate), F.col("horizon_months"))
    return cur.crossJoin(F.broadcast(hz)).select(
        "source", "entity", "horizon_months", F.col("current_tb").cast("double").alias("current_tb"),
        (F.col("current_tb") * factor).alias("projected_tb"),
        (F.round(F.col("current_tb") * factor, 2) * F.col("horizon_months") * 0.7).alias("storage_tb"),
        factor.alias("factor"),
    )


def run_target_checks(runs: DataFrame) -> DataFrame:
    """One row per successful run and applicable measure, against its target."""
    ok = runs.filter(_status() == "SUCCESS")
    secs = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / 1e6
    rate = F.try_divide("rows_read", secs)
    checks = [
        (F.col("pipeline_name") == "refine_trips", "etl_throughput", rate, 10000.0, True),
        (F.col("pipeline_name") == "refine_trips", "spark_job_time", secs, 120.0, False),
        (F.col("job_type") == "warehouse_job", "warehouse_load_time", secs, 30.0, False),
        (F.col("job_type") == "migration", "migration_throughput", rate, 5000.0, True),
        (F.col("pipeline_name") == "end_to_end", "end_to_end_time", secs, 300.0, False),
    ]
    entries = F.array(*[
        F.when(cond, F.struct(F.lit(name).alias("measure"), value.cast("double").alias("value"),
                              F.lit(target).alias("target"), F.lit(at_least).alias("_min")))
        for cond, name, value, target, at_least in checks
    ])
    exploded = ok.select("run_id", F.explode(F.array_compact(entries)).alias("m")).select("run_id", "m.*")
    passed = F.when(F.col("_min"), F.col("value") >= F.col("target")).otherwise(F.col("value") <= F.col("target"))
    return exploded.select("run_id", "measure", "value", "target", F.coalesce(passed, F.lit(False)).alias("passed"))


def span_durations(spans: DataFrame) -> DataFrame:
    ms = (F.unix_micros("end_ts") - F.unix_micros("start_ts")) / 1000.0
    return spans.groupBy("span_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("spans"),
        F.count_if(F.col("end_ts").isNull()).cast("bigint").alias("open_spans"),
        F.count_if(F.col("status") == "ERROR").cast("bigint").alias("error_spans"),
        F.sum(ms).alias("total_ms"), F.avg(ms).alias("mean_ms"), F.max(ms).alias("max_ms"),
    )


# --------------------------------------------------------------------------- jobs


def metric_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metric_snapshot(read_table(spark, data_dir, "metric_points"))


def quarantine_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantine_rate(read_table(spark, data_dir, "pipeline_runs"))


def threshold_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return threshold_alerts(read_table(spark, data_dir, "metric_points"), alert_rules(spark))


def sustained_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sustained_alerts(read_table(spark, data_dir, "metric_points"), alert_rules(spark))


def slo_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return slo_report(read_table(spark, data_dir, "pipeline_runs"))


def rolling_slo_burn_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_slo_burn(read_table(spark, data_dir, "pipeline_runs"))


def cost_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cost_rollup(read_table(spark, data_dir, "metric_points"))


def growth_projection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth_projection(read_table(spark, data_dir, "feed_manifests"))


def run_target_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_target_checks(read_table(spark, data_dir, "pipeline_runs"))


def span_durations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return span_durations(read_table(spark, data_dir, "trace_spans"))

