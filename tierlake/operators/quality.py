"""Data-quality rules, suites, profiles, scores and quarantine.

A rule is a labelled failure test.  Row-local rules (not NULL, range, allowed
values, regex, SQL expression, data type) become boolean ``Column`` tests, and
a whole suite is evaluated in **one** aggregate over the table however many
rules it has.  Uniqueness needs a distinct count and referential integrity a
join; both are separate aggregates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ERR_NULL_KEY = "ERR_NULL_KEY"
ERR_RANGE_INVALID = "ERR_RANGE_INVALID"
ERR_VALUE_NOT_ALLOWED = "ERR_VALUE_NOT_ALLOWED"
ERR_REGEX_MISMATCH = "ERR_REGEX_MISMATCH"
ERR_DATATYPE_MISMATCH = "ERR_DATATYPE_MISMATCH"
ERR_DUPLICATE_KEY = "ERR_DUPLICATE_KEY"
ERR_FOREIGN_KEY_VIOLATION = "ERR_FOREIGN_KEY_VIOLATION"
ERR_CUSTOM_RULE_VIOLATION = "ERR_CUSTOM_RULE_VIOLATION"

#: Output schema of a rule result.
RULE_RESULT_COLUMNS = ["rule_name", "column", "passed", "total_records", "failed_records", "error_code"]


@dataclass(frozen=True)
class Rule:
    """One check.  ``kind`` is not_null, range, allowed_values, regex, expression or
    data_type, which test each row, or unique, which looks at all of them."""

    column: str
    kind: str
    min_value: float | None = None
    max_value: float | None = None
    allowed: tuple = ()
    pattern: str | None = None
    expression: str | None = None
    expected_type: str | None = None
    name: str | None = None
    error_code: str = field(default="")

    @property
    def rule_name(self) -> str:
        return self.name or f"{self.column}:{self.kind}"

    @property
    def code(self) -> str:
        if self.error_code:
            return self.error_code
        return {
            "not_null": ERR_NULL_KEY,
            "range": ERR_RANGE_INVALID,
            "allowed_values": ERR_VALUE_NOT_ALLOWED,
            "regex": ERR_REGEX_MISMATCH,
            "expression": ERR_CUSTOM_RULE_VIOLATION,
            "data_type": ERR_DATATYPE_MISMATCH,
            "unique": ERR_DUPLICATE_KEY,
        }[self.kind]

    def fails(self, df: DataFrame, *, null_fails: bool = False) -> Column:
        """True where a row fails.  NULL passes every rule but not_null, unless
        ``null_fails`` (as quarantine uses) makes a NULL in the column fail too."""
        c = F.col(f"`{self.column}`") if self.column in df.columns else None
        if self.kind == "data_type":
            actual = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields).get(self.column)
            ok = actual is not None and actual.lower() == (self.expected_type or "").lower()
            return F.lit(not ok)
        if self.kind == "expression" and c is None:  # a rule on whole rows has no column of its own
            return F.coalesce(~F.expr(self.expression or "true"), F.lit(False))
        if c is None:
            return F.lit(True)
        if self.kind == "not_null":
            return c.isNull()
        if self.kind == "range":
            cond = F.lit(True)
            if self.min_value is not None:
                cond = cond & (c >= F.lit(self.min_value))
            if self.max_value is not None:
                cond = cond & (c <= F.lit(self.max_value))
            bad = ~cond
        elif self.kind == "allowed_values":
            bad = ~c.isin(list(self.allowed))
        elif self.kind == "regex":
            bad = ~c.rlike(self.pattern or "")
        elif self.kind == "expression":
            bad = ~F.expr(self.expression or "true")
        else:
            raise ValueError(f"unknown rule kind {self.kind!r}")
        if null_fails:
            return c.isNull() | F.coalesce(bad, F.lit(False))
        return F.coalesce(bad, F.lit(False))


    def failures(self, df: DataFrame) -> Column:
        """The aggregate that counts failures; for unique, rows minus distinct values (NULL is one)."""
        if self.kind != "unique":
            return F.count_if(self.fails(df))
        if self.column not in df.columns:
            return F.count(F.lit(1))
        c = F.col(f"`{self.column}`")
        return F.count(F.lit(1)) - F.count_distinct(c) - F.coalesce(F.max(c.isNull().cast("int")), F.lit(0))


#: The trip feed's rule suite, in evaluation order.
TRIP_RULES: tuple[Rule, ...] = (
    Rule("VendorID", "not_null"),
    Rule("VendorID", "allowed_values", allowed=(1, 2)),
    Rule("passenger_count", "range", min_value=1, max_value=8),
    Rule("trip_distance", "range", min_value=0.01, max_value=500),
    Rule("total_amount", "range", min_value=0),
    Rule("payment_type", "allowed_values", allowed=(1, 2, 3, 4, 5, 6)),
)


#: The field of a rule that takes the argument of a configured check.
CHECK_ARGUMENTS = {"allowed_values": "allowed", "regex": "pattern", "data_type": "expected_type", "expression": "expression"}


def configured_rules(config: Mapping[str, Mapping]) -> list[Rule]:
    """The rules of a configuration ``{column: {check: argument}}``, in its order.

    ``not_null`` and ``unique`` take True, ``range`` its least and greatest value (None
    leaves an end open), the others their one argument.  The column ``*`` stands for whole rows."""
    rules = []
    for column, check, argument in ((column, *entry) for column, checks in config.items() for entry in checks.items()):
        if check == "range":
            fields = dict(zip(("min_value", "max_value"), argument, strict=True))
        elif check in CHECK_ARGUMENTS:
            fields = {CHECK_ARGUMENTS[check]: argument}
        elif check in ("not_null", "unique") and argument is True:
            fields = {}
        else:
            raise ValueError(f"unknown check {check!r}: {argument!r} for column {column!r}")
        rules.append(Rule(column, check, **fields))
    return rules


def rule_counts(df: DataFrame, rules: Sequence[Rule], group_by: Sequence[str] = (), more: Sequence[Column] = ()) -> DataFrame:
    """One fused aggregate: total rows, failures per rule and rows failing any rule that tests rows.

    Columns: ``group_by...``, ``total_records``, ``f0..fn``, ``rows_failing_any``, and
    ``more`` aggregates to take in the same pass.
    """
    tests = [r.fails(df) for r in rules if r.kind != "unique"]
    any_fail = F.lit(False)
    for t in tests:
        any_fail = any_fail | t
    aggs = [F.count(F.lit(1)).alias("total_records")]
    aggs += [r.failures(df).alias(f"f{i}") for i, r in enumerate(rules)]
    aggs.append(F.count_if(any_fail).alias("rows_failing_any"))
    grouped = df.groupBy(*group_by) if group_by else df.groupBy()
    return grouped.agg(*aggs, *more)


def rule_results(df: DataFrame, rules: Sequence[Rule], group_by: Sequence[str] = ()) -> DataFrame:
    """One row per (group, rule) with the rule result columns plus
    ``rows_failing_any`` for the group."""
    counts = rule_counts(df, rules, group_by)
    entries = F.array(*[
        F.struct(
            F.lit(i).alias("rule_no"),
            F.lit(r.rule_name).alias("rule_name"),
            F.lit(r.column).alias("column"),
            F.col(f"f{i}").alias("failed_records"),
            F.lit(r.code).alias("error_code"),
        )
        for i, r in enumerate(rules)
    ])
    return (
        counts.select(*group_by, "total_records", "rows_failing_any", F.inline(entries))
        .withColumn("passed", F.col("failed_records") == 0)
    )


def run_suite(df: DataFrame, rules: Sequence[Rule] = TRIP_RULES) -> DataFrame:
    """Each rule's result and the suite verdict on every row.

    ``suite_failed_records`` is the largest single rule's failures (a lower
    bound on failing rows); ``rows_failing_any`` is the exact count.
    """
    res = rule_results(df, rules)
    return res.select(
        "rule_name", "column", "passed", "total_records", "failed_records", "error_code",
        F.min("passed").over(_whole()).alias("suite_passed"),
        F.max("failed_records").over(_whole()).alias("suite_failed_records"),
        "rows_failing_any",
        "rule_no",
    ).orderBy("rule_no").drop("rule_no")


def _whole():
    from pyspark.sql import Window

    # Only ever applied to the handful of per-rule rows of one suite.
    return Window.partitionBy()


def check_unique(df: DataFrame, columns: Sequence[str], rule_name: str, column_label: str) -> DataFrame:
    """Surplus copies of a key tuple: rows minus distinct tuples (NULL is a value)."""
    keyed = df.groupBy(*[F.col(f"`{c}`") for c in columns]).agg(F.count(F.lit(1)).alias("n"))
    agg = keyed.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total_records"), F.count(F.lit(1)).alias("keys"))
    return agg.select(
        F.lit(rule_name).alias("rule_name"),
        F.lit(column_label).alias("column"),
        (F.col("total_records") - F.col("keys") == 0).alias("passed"),
        F.col("total_records").cast("bigint").alias("total_records"),
        (F.col("total_records") - F.col("keys")).cast("bigint").alias("failed_records"),
        F.lit(ERR_DUPLICATE_KEY).alias("error_code"),
    )


def run_configured_suite(df: DataFrame, config: Mapping[str, Mapping]) -> DataFrame:
    """Each result of the rules that ``config`` states, and whether all of them pass.  A rule
    on a column that isn't there fails for every row; a configuration without rules gives
    no rows."""
    rules = configured_rules(config)
    if not rules:
        schema = "rule_name string, column string, passed boolean, total_records bigint, failed_records bigint, error_code string, suite_passed boolean"
        return df.sparkSession.createDataFrame([], schema)
    return run_suite(df, rules).select(*RULE_RESULT_COLUMNS, "suite_passed")


def check_reference(
    child: DataFrame,
    column: str,
    parent: DataFrame,
    parent_column: str,
    *,
    rule_name: str | None = None,
    nulls_fail: bool = True,
) -> DataFrame:
    """Child rows with no equal parent value.  A NULL child fails unless
    ``nulls_fail`` is False.  Parents are de-duplicated first so repeats in the
    parent never multiply child rows."""
    keys = parent.select(F.col(parent_column).alias("_pk")).distinct().withColumn("_hit", F.lit(True))
    joined = child.select(F.col(column).alias("_ck")).join(keys, F.col("_ck") == F.col("_pk"), "left")
    missing = F.col("_hit").isNull()
    if not nulls_fail:
        missing = missing & F.col("_ck").isNotNull()
    agg = joined.agg(F.count(F.lit(1)).alias("total_records"), F.count_if(missing).alias("failed_records"))
    return agg.select(
        F.lit(rule_name or f"{column}:reference").alias("rule_name"),
        F.lit(column).alias("column"),
        (F.col("failed_records") == 0).alias("passed"),
        "total_records",
        "failed_records",
        F.lit(ERR_FOREIGN_KEY_VIOLATION).alias("error_code"),
    )


# --------------------------------------------------------------------------- profiles


def row_digest(df: DataFrame, columns: Sequence[str]) -> Column:
    """128 bits that stand for a row's values, NULLs in their place, so that finding equal
    rows moves no whole ones."""
    values = [F.array_sort(F.map_entries(f"`{c}`")) if isinstance(df.schema[c].dataType, T.MapType) else F.col(f"`{c}`") for c in columns]
    nulls = [v.isNull() for v in values]
    return F.struct(F.xxhash64(*values, *nulls).alias("a"), F.xxhash64(F.lit(1), *nulls, *values).alias("b"))


def profile_table(df: DataFrame, dataset_name: str) -> DataFrame:
    """Rows, columns and whole-row duplicates (NULL equal to NULL)."""
    distinct_rows = df.groupBy(row_digest(df, df.columns).alias("row")).agg(F.count(F.lit(1)).alias("n"))
    agg = distinct_rows.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("distinct"))
    dup = (F.col("rows") - F.col("distinct")).cast("bigint")
    return agg.select(
        F.lit(dataset_name).alias("dataset_name"),
        F.col("rows").cast("bigint").alias("row_count"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        dup.alias("duplicate_rows"),
        F.when(F.col("rows") > 0, F.round(dup / F.col("rows") * 100.0, 2)).otherwise(F.lit(0.0)).alias("duplicate_pct"),
    )


def _is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: type, NULLs, exact distinct values (NULL counts once) and,
    for numeric columns, min, max and mean.  An empty table gives no rows.

    Distinct counts are one single-column aggregate per column: each reads
    only its own column from Parquet and combines map-side, so the table is
    never widened into one row per (row, column).
    """
    fields = df.schema.fields
    total = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[
            agg
            for f in fields
            if _is_numeric(f.dataType)
            for agg in (
                F.min(F.col(f"`{f.name}`").cast("double")).alias(f"{f.name}__min"),
                F.max(F.col(f"`{f.name}`").cast("double")).alias(f"{f.name}__max"),
                F.avg(F.col(f"`{f.name}`").cast("double")).alias(f"{f.name}__mean"),
            )
        ],
    )
    per_column = None
    for i, f in enumerate(fields):
        one = (
            df.groupBy(F.col(f"`{f.name}`").alias("v"))
            .agg(F.count(F.lit(1)).alias("n"))
            .agg(
                F.count(F.lit(1)).alias("distinct_count"),
                F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
            )
            .select(F.lit(i).alias("pos"), "distinct_count", "null_count")
        )
        per_column = one if per_column is None else per_column.unionByName(one)
    stats = F.array(*[
        F.struct(
            F.lit(i).alias("pos"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            (F.col(f"`{f.name}__min`") if _is_numeric(f.dataType) else F.lit(None).cast("double")).alias("min_value"),
            (F.col(f"`{f.name}__max`") if _is_numeric(f.dataType) else F.lit(None).cast("double")).alias("max_value"),
            (F.col(f"`{f.name}__mean`") if _is_numeric(f.dataType) else F.lit(None).cast("double")).alias("mean_value"),
        )
        for i, f in enumerate(fields)
    ])
    described = total.filter(F.col("_rows") > 0).select("_rows", F.inline(stats))
    rows = F.col("_rows")
    return (
        described.join(per_column, "pos")
        .select(
            "column_name",
            "data_type",
            F.col("null_count").cast("bigint").alias("null_count"),
            F.round(F.col("null_count") / rows * 100.0, 2).alias("null_pct"),
            F.col("distinct_count").cast("bigint").alias("distinct_count"),
            F.round(F.col("distinct_count") / rows * 100.0, 2).alias("distinct_pct"),
            "min_value",
            "max_value",
            "mean_value",
            "pos",
        )
        .orderBy("pos")
        .drop("pos")
    )


def approx_profile_columns(df: DataFrame, rsd: float = 0.01, accuracy: int = 10000) -> DataFrame:
    """Cheap profile in one pass: approximate distinct counts (HyperLogLog++)
    and approximate median and 95th percentile (Greenwald-Khanna sketches).

    Relative error of the distinct counts is ``rsd``; percentile rank error
    is at most ``1 / accuracy`` of the rows.
    """
    fields = df.schema.fields
    aggs = []
    for f in fields:
        c = F.col(f"`{f.name}`")
        aggs.append(F.approx_count_distinct(c, rsd).alias(f"{f.name}__d"))
        if _is_numeric(f.dataType):
            aggs.append(F.percentile_approx(c.cast("double"), [0.5, 0.95], accuracy).alias(f"{f.name}__p"))
    row = df.agg(*aggs)
    entries = F.array(*[
        F.struct(
            F.lit(i).alias("pos"),
            F.lit(f.name).alias("column_name"),
            F.col(f"`{f.name}__d`").cast("bigint").alias("approx_distinct"),
            (F.col(f"`{f.name}__p`")[0] if _is_numeric(f.dataType) else F.lit(None).cast("double")).alias("p50"),
            (F.col(f"`{f.name}__p`")[1] if _is_numeric(f.dataType) else F.lit(None).cast("double")).alias("p95"),
        )
        for i, f in enumerate(fields)
    ])
    return row.select(F.inline(entries)).orderBy("pos").drop("pos")


def top_values(df: DataFrame, columns: Sequence[str], k: int = 5) -> DataFrame:
    """The ``k`` most frequent values per column; ties by text ascending, NULL first.

    Values are counted per (column, value) with map-side combining before any
    ranking, so the ranking window sees one row per distinct value only.
    """
    from pyspark.sql import Window

    total = df.agg(F.count(F.lit(1)).alias("_rows"))
    stacked = df.select(
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"))
            for i, c in enumerate(columns)
        ])).alias("e")
    ).select("e.*")
    counted = stacked.groupBy("pos", "column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
    w = Window.partitionBy("pos").orderBy(F.desc("row_count"), F.asc_nulls_first("value"))
    ranked = counted.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return (
        ranked.crossJoin(F.broadcast(total))
        .select(
            "column_name",
            F.col("rank").cast("int").alias("rank"),
            "value",
            F.col("row_count").cast("bigint").alias("row_count"),
            F.round(F.col("row_count") / F.col("_rows") * 100.0, 2).alias("pct"),
            "pos",
        )
        .orderBy("pos", "rank")
        .drop("pos")
    )


# --------------------------------------------------------------------------- score


def quality_score(df: DataFrame, rules: Sequence[Rule] = TRIP_RULES, group_by: Sequence[str] = ()) -> DataFrame:
    """Score 0-100 per group from completeness (35%), uniqueness (25%) and rule
    validity (40%), graded A >= 90, B >= 80, C >= 70, else F.

    completeness = 100 - mean over columns of each column's NULL % rounded to 2
    places; uniqueness = 100 - whole-row duplicate %, rounded alike; validity = % of
    rules that pass.  A part with no input scores 100.  The overall score is taken
    from the exact parts, which are rounded to 2 places only afterwards.
    """
    group_by = list(group_by)
    data_cols = [c for c in df.columns if c not in group_by]
    nulls = [F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(data_cols)]
    counts = rule_counts(df, rules, group_by, more=nulls)
    distinct = (
        df.groupBy(*group_by, row_digest(df, data_cols).alias("_row"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(*group_by)
        .agg(F.count(F.lit(1)).alias("_distinct"))
    )
    joined = counts.join(distinct, group_by, "inner") if group_by else counts.crossJoin(distinct)
    rows = F.col("total_records")
    null_pcts = [F.round(F.col(f"n{i}") / rows * 100.0, 2) for i in range(len(data_cols))]
    mean_null = sum(null_pcts[1:], null_pcts[0]) / F.lit(float(len(data_cols))) if data_cols else F.lit(0.0)
    completeness = F.when(rows > 0, F.greatest(F.lit(0.0), 100.0 - mean_null)).otherwise(100.0)
    uniqueness = F.when(
        rows > 0, F.greatest(F.lit(0.0), 100.0 - F.round((rows - F.col("_distinct")) / rows * 100.0, 2))
    ).otherwise(100.0)
    passed = [F.when(F.col(f"f{i}") == 0, 1).otherwise(0) for i in range(len(rules))]
    validity = (sum(passed[1:], passed[0]) / F.lit(float(len(rules))) * 100.0) if rules else F.lit(100.0)
    scored = joined.select(
        *group_by,
        completeness.cast("double").alias("completeness"),
        uniqueness.cast("double").alias("uniqueness"),
        validity.cast("double").alias("validity"),
    ).withColumn(
        "overall_score",
        F.round(0.35 * F.col("completeness") + 0.25 * F.col("uniqueness") + 0.40 * F.col("validity"), 2),
    )
    rounded = {part: F.round(part, 2) for part in ("completeness", "uniqueness", "validity")}
    return scored.withColumns(rounded).withColumn("grade", grade(F.col("overall_score")))


def grade(score: Column) -> Column:
    return (
        F.when(score >= 90, "A").when(score >= 80, "B").when(score >= 70, "C").otherwise("F")
    )


# --------------------------------------------------------------------------- quarantine


def tag_failures(df: DataFrame, rules: Sequence[Rule], *, null_fails: bool = True) -> DataFrame:
    """Add ``_failed_rules`` and ``_error_codes``: the rules each row fails, in rule order."""
    names = [F.when(r.fails(df, null_fails=null_fails), F.lit(r.rule_name)) for r in rules]
    codes = [F.when(r.fails(df, null_fails=null_fails), F.lit(r.code)) for r in rules]
    empty = F.array().cast("array<string>")
    return df.withColumns({
        "_failed_rules": F.array_compact(F.array(*names)) if rules else empty,
        "_error_codes": F.array_compact(F.array(*codes)) if rules else empty,
    })


def quarantine_split(
    df: DataFrame,
    rules: Sequence[Rule],
    execution_id: str,
    quarantined_at: str,
    *,
    null_fails: bool = True,
) -> DataFrame:
    """Every input row, tagged with the rules it fails, the codes, the
    quarantine time (only if any rule failed) and the run id.  Rows with an
    empty ``_failed_rules`` are the valid ones; the rest are quarantined."""
    tagged = tag_failures(df, rules, null_fails=null_fails)
    return tagged.withColumns({
        "_quarantined_at_utc": F.when(
            F.size("_failed_rules") > 0, F.to_timestamp(F.lit(quarantined_at))
        ).cast("timestamp"),
        "_execution_id": F.lit(execution_id),
    })


def failed_row_samples(df: DataFrame, rules: Sequence[Rule], k: int = 3, *, null_fails: bool = True) -> DataFrame:
    """Up to ``k`` example rows per failing rule, as JSON, with the rule's failure count.

    Failures are exploded to (rule, row) pairs and ranked by a hash of the
    row.  The ``row_number() <= k`` filter is planned as a window group limit,
    so each map task forwards at most ``k`` rows per rule to the shuffle and a
    rule failing on most of the table never lands whole in one task.
    """
    from pyspark.sql import Window

    tagged = tag_failures(df, rules, null_fails=null_fails)
    row_json = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), {"ignoreNullFields": "false"})
    pairs = tagged.select(F.explode("_failed_rules").alias("rule_name"), row_json.alias("row_json"))
    pairs = pairs.withColumn("_h", F.xxhash64("row_json"))
    counts = pairs.groupBy("rule_name").agg(F.count(F.lit(1)).alias("failures"))
    w = Window.partitionBy("rule_name").orderBy("_h", "row_json")
    picked = pairs.withColumn("sample_no", F.row_number().over(w)).filter(F.col("sample_no") <= k)
    order = {r.rule_name: i for i, r in enumerate(rules)}
    rule_order = F.create_map(*[x for name, i in order.items() for x in (F.lit(name), F.lit(i))])
    return (
        picked.join(counts, "rule_name")
        .select(
            "rule_name",
            F.col("sample_no").cast("int").alias("sample_no"),
            F.col("failures").cast("bigint").alias("failures"),
            "row_json",
        )
        .orderBy(rule_order[F.col("rule_name")], "sample_no")
    )


# --------------------------------------------------------------------------- schemas


def schema_check(actual: T.StructType, expected: T.StructType) -> list[tuple]:
    """Findings of a table's schema against the expected one (names exact,
    nullability ignored): missing, unexpected and type_mismatch."""
    have = {f.name: f.dataType.simpleString() for f in actual.fields}
    want = {f.name: f.dataType.simpleString() for f in expected.fields}
    out = []
    for name, t in want.items():
        if name not in have:
            out.append((name, "missing", t, None, True))
        elif have[name] != t:
            out.append((name, "type_mismatch", t, have[name], True))
    for name, t in have.items():
        if name not in want:
            out.append((name, "unexpected", None, t, False))
    return out


SCHEMA_CHECK_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("finding", T.StringType()),
    T.StructField("expected_type", T.StringType()),
    T.StructField("actual_type", T.StringType()),
    T.StructField("blocking", T.BooleanType()),
])


def schema_drift(batch: T.StructType, baseline: T.StructType) -> list[tuple]:
    """Drift of a batch schema against a baseline: added, removed and
    type_changed columns; when both name sets are equal, moved columns are
    reordered.  Positions are 1-based."""
    base = {f.name: (i + 1, f.dataType.simpleString()) for i, f in enumerate(baseline.fields)}
    new = {f.name: (i + 1, f.dataType.simpleString()) for i, f in enumerate(batch.fields)}
    out = []
    for name, (pos, t) in base.items():
        if name not in new:
            out.append((name, "removed", t, None, pos, None, True))
        elif new[name][1] != t:
            out.append((name, "type_changed", t, new[name][1], pos, new[name][0], True))
    for name, (pos, t) in new.items():
        if name not in base:
            out.append((name, "added", None, t, None, pos, True))
    if set(base) == set(new):
        for name, (pos, t) in base.items():
            if new[name][0] != pos and new[name][1] == t:
                out.append((name, "reordered", t, new[name][1], pos, new[name][0], True))
    return out


SCHEMA_DRIFT_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("change", T.StringType()),
    T.StructField("baseline_type", T.StringType()),
    T.StructField("batch_type", T.StringType()),
    T.StructField("baseline_position", T.IntegerType()),
    T.StructField("batch_position", T.IntegerType()),
    T.StructField("drift_detected", T.BooleanType()),
])
