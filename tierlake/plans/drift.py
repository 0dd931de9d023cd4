"""Whether a landing's trips are distributed as those of the landing before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.plans.fact_table import BATCH
from tierlake.plans.trips import landing_date, read_silver, silver_table
from tierlake.session import configure, run_folder

FEATURES = ["passenger_count", "trip_distance", "total_amount", "trip_duration_minutes", "average_speed_mph", "tip_percentage"]
#: A bin's share counts as at least this much, so that an empty one doesn't decide alone.
LEAST_SHARE = 0.0001
#: The population stability index above which a feature has drifted.
DRIFTED_ABOVE = 0.2


def decile_edges(counts: DataFrame) -> DataFrame:
    """Per landing date and feature, the values that up to nine tenths of its rows reach.

    ``counts`` holds how often each value occurs, so that a window runs over different values,
    not over rows."""
    known = counts.where(F.col("value").isNotNull())
    total = known.groupBy(BATCH, "feature").agg(F.sum("n").alias("total"))
    so_far = F.sum("n").over(Window.partitionBy(BATCH, "feature").orderBy("value"))
    reached = known.withColumn("so_far", so_far).join(F.broadcast(total), [BATCH, "feature"])  # a few rows a day
    edges = [F.min(F.when(F.col("so_far") * 10 >= F.col("total") * k, F.col("value"))) for k in range(1, 10)]
    return reached.groupBy(BATCH, "feature").agg(F.array_distinct(F.array(*edges)).alias("edges"))


def feature_drift(trips: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """The population stability index of each feature, per landing date against the one before.

    Bins are the earlier date's tenths; NULL is a bin of its own, and NaN the greatest value."""
    spark, folder = trips.sparkSession, run_folder(trips.sparkSession, "value-counts")
    value = F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]))
    trips.select(landing_date().alias(BATCH), value).groupBy(BATCH, "feature", "value").agg(F.count("*").alias("n")).write.parquet(folder)
    counts = spark.read.parquet(folder)
    days = counts.where(F.col("feature") == features[0]).groupBy(BATCH).agg(F.sum("n").alias("rows"))
    in_order = Window.orderBy(BATCH)  # one row a day
    pairs = days.select(BATCH, "rows", F.lag(BATCH).over(in_order).alias("baseline_date"), F.lag("rows").over(in_order).alias("baseline_rows")).where("baseline_date is not null")
    sides = pairs.select("*", F.explode(F.array(BATCH, "baseline_date")).alias("_day"))
    edges = decile_edges(counts).withColumnRenamed(BATCH, "baseline_date")
    # both are small: two rows a day, and one a day and feature
    placed = counts.withColumnRenamed(BATCH, "_day").join(F.broadcast(sides), "_day").join(F.broadcast(edges), ["baseline_date", "feature"], "left")
    below = F.size(F.filter(F.coalesce("edges", F.array().cast("array<double>")), lambda edge: edge < F.col("value")))
    keys = [BATCH, "feature", "baseline_date", "rows", "baseline_rows"]
    of = lambda day: F.sum(F.when(F.col("_day") == F.col(day), F.col("n")).otherwise(0))
    bins = placed.groupBy(*keys, F.when(F.col("value").isNotNull(), below).alias("bin")).agg(of(BATCH).alias("now"), of("baseline_date").alias("then"))
    p = F.greatest(F.col("now") / F.col("rows"), F.lit(LEAST_SHARE))
    q = F.greatest(F.col("then") / F.col("baseline_rows"), F.lit(LEAST_SHARE))
    found = bins.groupBy(*keys).agg(F.sum((p - q) * F.log(p / q)).alias("psi"))
    return found.select(BATCH, "feature", "baseline_date", "rows", "baseline_rows", "psi", (F.col("psi") > DRIFTED_ABOVE).alias("drifted"))


def landing_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of the cleaned trips' numeric fields from landing to landing."""
    configure(spark)
    return feature_drift(read_silver(spark, silver_table(spark, data_dir)))
