"""The order in which a source database's tables can be loaded, from its catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.session import configure, run_folder
from tierlake.tables import read_table

TABLE = ["database_name", "table_name"]


def _fixpoint(start: DataFrame, grow, name: str) -> DataFrame:
    """Applies ``grow`` until its result stays the same; each pass is stored."""
    spark, folder = start.sparkSession, run_folder(start.sparkSession, name)
    seen, step, rows = None, 0, start
    while True:
        rows.write.parquet(f"{folder}/{step}")
        rows = spark.read.schema(start.schema).parquet(f"{folder}/{step}")
        now = rows.agg(F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()
        if now == seen:
            return rows
        seen, step, rows = now, step + 1, grow(rows)


def load_steps(tables: DataFrame, references: DataFrame) -> DataFrame:
    """``load_step`` and ``in_cycle`` per table: a table comes one step after the last that it
    refers to.  Tables that all reach each other can only be loaded together and share a step.

    ``references`` has database_name, table_name and parent, another table of ``tables``."""
    doubled = lambda r: r.union(
        r.join(r.select("database_name", F.col("table_name").alias("parent"), F.col("parent").alias("next")), ["database_name", "parent"])
        .select(*TABLE, F.col("next").alias("parent"))).distinct()
    reached = _fixpoint(references.distinct(), doubled, "reached-tables")
    back = reached.select("database_name", F.col("table_name").alias("parent"), F.col("parent").alias("table_name"))
    cycles = reached.join(back, ["database_name", "table_name", "parent"]).groupBy(*TABLE).agg(F.min("parent").alias("cycle"))
    grouped = tables.join(cycles, TABLE, "left").select(*TABLE, F.coalesce("cycle", "table_name").alias("load_group"), F.col("cycle").isNotNull().alias("in_cycle"))
    parents = grouped.select("database_name", F.col("table_name").alias("parent"), F.col("load_group").alias("after"))
    links = references.join(grouped, TABLE).join(parents, ["database_name", "parent"]).where("load_group <> after").select("database_name", "load_group", "after").distinct()

    def later(steps: DataFrame) -> DataFrame:
        before = steps.select("database_name", F.col("load_group").alias("after"), F.col("load_step").alias("before"))
        least = links.join(before, ["database_name", "after"]).groupBy("database_name", "load_group").agg((F.max("before") + 1).alias("least"))
        return steps.join(least, ["database_name", "load_group"], "left").select("database_name", "load_group", F.coalesce("least", "load_step").alias("load_step"))

    first = grouped.select("database_name", "load_group").distinct().withColumn("load_step", F.lit(1))
    return grouped.join(_fixpoint(first, later, "load-steps"), ["database_name", "load_group"]).select(*TABLE, "load_step", "in_cycle")


def migration_load_order(catalog: DataFrame) -> DataFrame:
    """Per base table: its load step, keys, indexes, foreign keys with both ends, and the
    tables it refers to that don't exist, which hold nothing up."""
    tables = catalog.where("table_type = 'BASE TABLE'").select(*TABLE).distinct()
    columns = catalog.join(tables, TABLE, "left_semi")
    known = tables.select("database_name", F.col("table_name").alias("referenced_table"), F.lit(True).alias("known"))
    types = columns.groupBy("database_name", F.col("table_name").alias("referenced_table"), F.col("column_name").alias("referenced_column")).agg(
        F.min_by("column_type", "ordinal_position").alias("parent_type"))
    linked = columns.join(known, ["database_name", "referenced_table"], "left").join(types, ["database_name", "referenced_table", "referenced_column"], "left")
    key = F.struct("column_name", "column_type", F.col("referenced_table").alias("parent_table"), F.col("referenced_column").alias("parent_column"), "parent_type")
    in_order = lambda flag, value: F.transform(F.array_sort(F.collect_set(F.when(flag, F.struct("ordinal_position", value.alias("v"))))), lambda s: s["v"])
    foreign = F.col("referenced_table").isNotNull()
    described = linked.groupBy(*TABLE).agg(
        in_order(F.col("column_key") == "PRI", F.col("column_name")).alias("primary_key"),
        F.array_sort(F.collect_set("index_name")).alias("indexes"),
        in_order(foreign, key).alias("foreign_keys"),
        F.array_sort(F.collect_set(F.when(foreign & F.col("known").isNull(), F.col("referenced_table")))).alias("missing_parents"),
    )
    references = linked.where("known and referenced_table <> table_name").select(*TABLE, F.col("referenced_table").alias("parent"))
    return described.join(load_steps(tables, references), TABLE).select(
        *TABLE, "load_step", "in_cycle", "primary_key", "indexes", "foreign_keys", "missing_parents")


def migration_load_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return migration_load_order(read_table(configure(spark), data_dir, "catalog_columns"))
