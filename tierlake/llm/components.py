"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.session import run_folder


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id of ``links`` (a, b); component is the least id.

    Alternates two joins that hang each id's neighbours on the smallest one, until
    every component is a star around its least id.  Each pass is written to the
    shared folder, so a lost executor costs one pass at most."""
    spark, folder = links.sparkSession, run_folder(links.sparkSession, "components")
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    step = 0
    while True:
        edges.write.parquet(f"{folder}/{step}")
        edges = spark.read.schema("u long, v long").parquet(f"{folder}/{step}")
        ends = edges.select(F.col("u").alias("id"), F.lit(1).alias("hangs")).union(edges.select("v", F.lit(0)))
        # in a star every leaf hangs on one node, which hangs on none
        if ends.groupBy("id").agg(F.sum("hangs").alias("n"), F.min("hangs").alias("least")).where("n > 1 or n > least").isEmpty():
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
        step += 1
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        outer = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = outer.groupBy("u").agg(F.min("v").alias("m"))
        inner = outer.join(least, "u")
        edges = inner.select("u", F.col("m").alias("v")).union(inner.where("v <> m").select("v", "m")).distinct()
