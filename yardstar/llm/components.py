"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from yardstar.llm.common import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges`` (a, b: long) with the smallest node it reaches.

    Returns node and component. In each pass a node takes the smallest label around
    it, then the label of that label, so labels cross long chains in few passes."""
    edges = edges.filter(F.col("a") != F.col("b"))
    both = written(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = written(both.groupBy(F.col("a").alias("node"))
                     .agg(F.least(F.min("a"), F.min("b")).alias("component")), "labels")
    while True:
        around = (both.join(labels, F.col("b") == F.col("node")).groupBy("a")
                  .agg(F.min("component").alias("least")))
        lower = written(labels.join(around, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("old"), F.least("component", "least").alias("label")), "labels")
        jump = lower.select(F.col("node").alias("at"), F.col("label").alias("component"))
        labels = written(lower.join(jump, F.col("label") == F.col("at"))
                         .select("node", "component", (F.col("component") < F.col("old")).alias("moved")), "labels")
        if not labels.filter("moved").take(1):
            return labels.select("node", "component")
        labels = labels.select("node", "component")
