"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.llm.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """The smallest reachable node of every node that has an edge.

    ``edges`` has columns ``a`` and ``b`` of one orderable type.  Every step gives
    each node the smallest label among its neighbours and then follows labels one
    hop further, so long chains take few steps.  Labels are written between
    steps, which lets Spark split the partitions of a node with many edges.
    Returns ``node`` and ``root``.
    """
    ways = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    both = scratch.keep(edges.where("a != b").select(ways.alias("way")).select("way.a", "way.b").distinct(), "edges")
    labels = scratch.keep(both.groupBy(F.col("a").alias("node"))
                          .agg(F.min("b").alias("low"))
                          .select("node", F.least("node", "low").alias("root")), "labels-0")
    step = 0
    while True:
        step += 1
        near = (both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("near"))
                .agg(F.min("root").alias("low")))
        lower = scratch.keep(labels.join(near, labels.node == near.near)
                             .select("node", "root", F.least("root", "low").alias("next")), f"lower-{step}")
        hop = lower.select(F.col("node").alias("via"), F.col("next").alias("beyond"))
        moved = scratch.keep(lower.join(hop, lower.next == hop.via)
                             .select("node", F.least("next", "beyond").alias("root"),
                                     (F.least("next", "beyond") != F.col("root")).alias("changed")), f"moved-{step}")
        changed = not moved.where("changed").isEmpty()
        scratch.drop(f"lower-{step}", f"moved-{step - 1}", "labels-0")
        labels = moved.select("node", "root")
        if not changed:
            return labels
