"""Connected components of an undirected graph given as an edge DataFrame.

Each round every node takes the smallest label among itself and its neighbours and
passes it on to the node that its old label names; then it jumps to its label's
label. This goes on until no label changes, which takes about as many rounds as the
number of nodes has binary digits, also for long chains. The labels are written to the shared folder each
round, which keeps lineage short: after the loss of an executor work restarts
from the last round. The driver sees one number per round.

A hub's edges and the nodes that already share one label all look up the same
row; :func:`feedwork.operators.joins.spread_join` deals them out over many keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwork.operators.joins import spread_join
from feedwork.sources.staging import stage


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` where ``component`` is the smallest node id of its component."""
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    both = stage(e.union(e.select("b", "a")).distinct(), "edges")
    labels = stage(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("label")), "labels")
    while True:
        seen = spread_join(both, labels.toDF("b", "seen"), "b", "a")
        step = (labels.join(seen.groupBy(F.col("a").alias("node")).agg(F.min("seen").alias("seen")), "node")
                .select("node", F.col("label").alias("old"), F.least("label", "seen").alias("label")))
        passed = step.where("label < old").groupBy(F.col("old").alias("node")).agg(F.min("label").alias("passed"))
        step = step.join(passed, "node", "left").select("node", "old", F.least("label", "passed").alias("label"))
        jumped = spread_join(step, labels.toDF("label", "next"), "label", "node")
        moved = stage(jumped.select("node", "old", F.least("label", "next").alias("label")), "labels")
        labels = moved.select("node", "label")
        if moved.where("label != old").isEmpty():
            return labels.withColumnRenamed("label", "component")
