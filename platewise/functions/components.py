"""Connected components of an undirected graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.session import storage_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(src, dst)``.

    The component is the smallest node reachable.  Each round takes the smallest
    label of the neighbours (a join and a grouped minimum, combined before the
    shuffle) and then jumps to the label of that label, so long chains close in
    few rounds.  Rounds go on until no label changes.  Every round's labels are
    checkpointed in shared storage, so a lost executor costs one round at most;
    the driver only reads whether anything changed.
    """
    storage_root(edges.sparkSession)
    edges = (edges.filter("src != dst").select("src", "dst")
             .unionByName(edges.filter("src != dst").select(F.col("dst").alias("src"),
                                                            F.col("src").alias("dst")))
             .distinct().checkpoint())
    labels = edges.groupBy(F.col("src").alias("node")).agg(
        F.least(F.min("dst"), F.first("src")).alias("component")).checkpoint()
    while True:
        spread = edges.join(labels.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), "component")
        best = labels.unionByName(spread).groupBy("node").agg(F.min("component").alias("component"))
        hop = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        after = best.join(hop, "component", "left").select(
            "node", F.least("component", F.coalesce("further", "component")).alias("component")
        ).checkpoint()
        changed = after.join(labels.withColumnRenamed("component", "before"), "node").filter(
            "component != before")
        done = changed.isEmpty()
        labels = after
        if done:
            return labels
