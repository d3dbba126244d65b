"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.sources.tables import materialize


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``label``, the least node of its component, for every node with an edge.

    Labels move along the edges and then jump to the label of their label, so chains shorten by
    half or more in each step. Every step is written to the session's checkpoint directory, and
    nothing but the number of changed labels reaches the driver. Runs Spark jobs.
    """
    both = edges.select(F.col(a).alias("node"), F.col(b).alias("other")).union(edges.select(F.col(b), F.col(a)))
    both = materialize(both.where("node != other").distinct())
    labels = materialize(both.groupBy("node").agg(F.min("other").alias("other")).select("node", F.least("node", "other").alias("label")))
    while True:
        heard = both.join(labels.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("label").alias("heard"))
        step = labels.join(heard, "node").select("node", F.col("label").alias("old"), F.least("label", "heard").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("far"))
        step = materialize(step.join(jump, "label", "left").select("node", "old", F.least("label", "far").alias("label")))
        labels = step.select("node", "label")
        if not step.where("label != old").limit(1).count():
            return labels
