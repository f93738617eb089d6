"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailcast.llm.tables import saved


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(``node``, ``label``) for every node that has an edge; ``label`` is the
    smallest node reachable.

    Each round gives a node the smallest label next to it and then that label's
    own label, so chains shorten by half. Labels are written after each round;
    minima are taken before the shuffle, so a node with very many edges is no
    burden. An empty graph gives no rows.
    """
    both = edges.select(F.col(a).alias("node"), F.col(b).alias("other")).union(edges.select(F.col(b), F.col(a)))
    both = saved(both.distinct(), "components-edges")
    labels = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("label"))
    labels = saved(labels, "components")
    while True:
        near = both.join(labels.select(F.col("node").alias("other"), "label"), "other").groupBy("node").agg(F.min("label").alias("near"))
        lower = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("via"))
        ahead = labels.select(F.col("node").alias("via"), F.col("label").alias("next"))
        step = lower.join(ahead, "via", "left").select("node", "old", F.least("via", F.coalesce("next", "via")).alias("label"))
        step = saved(step, "components")
        labels = step.select("node", "label")
        if step.where("label != old").isEmpty():
            return labels
