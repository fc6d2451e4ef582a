"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.tasks import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label the ends of links (a, b) with the smallest node they can reach: node, component.

    In each round a node takes the least label among its neighbours and its own, then the label of that
    label, until nothing changes. Labels stay in Spark and are stored after each round.
    """
    ends = materialize(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = ends.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select("node", F.least("node", "least").alias("component"))
    while True:
        near = ends.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        taken = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        jumped = taken.join(labels.select(F.col("node").alias("via"), F.col("component").alias("of_via")), "via").select(
            "node", "old", F.least("via", "of_via").alias("component"))
        stored = materialize(jumped)
        labels = stored.select("node", "component")
        if stored.where("old <> component").isEmpty():
            return labels
