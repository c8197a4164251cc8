"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.merge import materialize


def components(links: DataFrame) -> DataFrame:
    """For every node of `links` (a, b) the smallest node it is connected with: node, component.

    Each step gives a node the smallest label among its neighbours and then that label's own label, so long chains
    shrink by half or more. Every step is a written table, and the work ends when no label changes.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).filter("a <> b").distinct())
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select(
        "node", F.least("node", "b").alias("component"), F.lit(True).alias("changed")))
    while not labels.filter("changed").isEmpty():
        known = labels.select(F.col("node").alias("b"), F.col("component").alias("label"))
        lowest = both.join(known, "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        merged = labels.select("node", "component").join(lowest, "node").withColumn("near", F.least("near", "component"))
        known = labels.select(F.col("node").alias("near"), F.col("component").alias("far"))
        labels = materialize(merged.join(known, "near").select(
            "node", F.least("near", "far").alias("label"), "component").select(
            "node", F.col("label").alias("component"), (F.col("label") < F.col("component")).alias("changed")))
    return labels.select("node", "component")
