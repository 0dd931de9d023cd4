"""Mixes the documents of several sources so that each gets its weight of the tokens.

Works like weighted fair queueing.  Within its source, each shuffled document finishes
at a virtual time: the source's tokens so far, divided by the source's target.  In the
order of these times all sources advance at the pace of their weights, and the mix
ends where the budget is used up.  A source with fewer tokens than its target starts
again from its first document, up to a limit.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.llm.running_totals import running_totals
from tierlake.session import run_folder

#: How often the mix may take a document.
MOST_TIMES = 3


def source_targets(sources: DataFrame, budget: int, most_times: int = MOST_TIMES) -> DataFrame:
    """Adds ``target`` to sources (weight, source_size): their share of the budget by weight.

    No target exceeds ``most_times`` the source's size.  What is cut off there is shared
    among the others by weight, until none is above.  Weights must be positive."""
    limit = F.col("source_size") * F.lit(float(most_times))
    share, filled = 0.0, -1
    while True:
        full = F.col("weight") * F.lit(share) >= limit
        state = sources.agg(F.count_if(full).alias("filled"), F.sum(F.when(full, limit)).alias("fixed"), F.sum(F.when(~full, F.col("weight"))).alias("weights")).first()
        if state.filled == filled or not state.weights:
            break
        filled, share = state.filled, (budget - (state.fixed or 0.0)) / state.weights
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(share if state.weights else math.inf), limit))


def mix_sources(records: DataFrame, weights: DataFrame, key: list[str], source: str = "source", size: str = "size",
                budget: int | None = None, most_times: int = MOST_TIMES, seed: int = 0) -> DataFrame:
    """How often the mix takes each record: ``record`` (a struct of all columns), ``size``,
    ``source_size``, ``target`` and ``finish_times``, one virtual time for each time taken.

    ``records`` should be narrow: keys and sizes, not texts.  ``weights`` has one row
    (source, weight) a source; null is a source of its own, and records of sources that
    it lacks are left out.  ``budget`` is the size of the mix, by default that of all
    records.  A null size counts as 0.  The shuffle depends only on ``key``, ``size`` and ``seed``, so
    reruns agree; equal rows may stand in for each other."""
    spark, folder = records.sparkSession, run_folder(records.sparkSession, "mixture")
    rows = records.select(
        F.struct(*(F.col(f"`{c}`") for c in records.columns)).alias("record"),
        F.col(f"`{source}`").alias("source"),
        F.coalesce(F.col(f"`{size}`").cast("long"), F.lit(0)).alias("size"),
        F.xxhash64(F.lit(seed), *(F.col(f"`{c}`") for c in key)).alias("draw"),
    )
    rows.write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    known = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double").alias("weight"))
    sized = sizes.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    # sources in a line: source_end is the total where a source ends
    running_totals(sized, [F.col("source").isNull(), F.col("source")], "source_size", "source_end").write.parquet(f"{folder}/sources")
    sources = spark.read.parquet(f"{folder}/sources")
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    targets = source_targets(sources, budget, most_times).select(F.col("source").alias("_source"), "source_size", "source_end", "target")
    placed = rows.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "source")
    # source_end tells sources apart, but for empty ones
    placed = running_totals(placed, [F.col("source_end"), F.col("draw"), F.col("size")], "size")
    placed = placed.withColumn("so_far", F.col("total") - F.col("source_end") + F.col("source_size"))

    def finish(times: Column) -> Column:
        done = times * F.col("source_size") + F.col("so_far")
        return F.struct((done / F.col("target")).alias("time"), F.col("source_end").alias("source"), done.alias("done"))

    turns = F.when(F.col("target") > 0, F.sequence(F.lit(0), F.least(F.lit(most_times - 1), F.floor(F.col("target") / F.col("source_size"))).cast("int")))
    queued = placed.where("size > 0").select("*", F.explode(turns).alias("turn")).select("size", finish(F.col("turn")).alias("finish"))
    queue = running_totals(queued, [F.col("finish")], "size")
    last = queue.where(F.col("total") <= budget).agg(F.max("finish").alias("last")).first().last
    if last is None:
        taken = F.array().cast("array<double>")
    else:
        end = F.struct(F.lit(last.time).alias("time"), F.lit(last.source).alias("source"), F.lit(last.done).alias("done"))
        times = F.transform(turns, lambda turn: finish(turn))
        taken = F.coalesce(F.transform(F.filter(times, lambda f: f <= end), lambda f: f["time"]), F.array().cast("array<double>"))
    return placed.select("record", "size", "source_size", "target", taken.alias("finish_times"))


def in_mixed_order(mixed: DataFrame) -> DataFrame:
    """The mix itself: each record as often as it is taken, sorted by ``finish_time``.

    Written as it is, its files hold the sources in proportion from the first to the last."""
    copies = mixed.select("record", "size", F.explode("finish_times").alias("finish_time"))
    return copies.repartitionByRange("finish_time").sortWithinPartitions("finish_time")
