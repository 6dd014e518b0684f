"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from releasewatch.session import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node named by an edge; component = its smallest node.

    ``edges`` has two columns ``a`` and ``b`` of one orderable type, without
    nulls; repeated edges and loops are harmless.  Every node points at a
    parent, at first itself.  A round hooks each node and its parent onto the
    smallest parent seen among the node's neighbours, then lets every node
    point at its parent's parent, so a chain of n nodes takes about log(n)
    rounds.  Rounds go on until no parent changes.  All steps are grouped
    minima, which combine before the shuffle, so a hub costs one row per task.
    """
    both = staged(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
                  .distinct(), "graph-edges")
    parents = both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("parent"))
    parents = staged(parents, "graph-parents")
    while True:
        seen = (both.join(parents.select(F.col("node").alias("b"), "parent"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("parent").alias("seen")))
        met = parents.join(seen, "node").select("node", "parent", F.least("parent", "seen").alias("low"))
        # A node takes the smallest parent that it, or any node below it, has met.
        offers = met.select("node", F.col("low").alias("offer")).unionByName(
            met.select(F.col("parent").alias("node"), F.col("low").alias("offer")))
        hooked = staged(offers.groupBy("node").agg(F.min("offer").alias("parent")), "graph-hooked")
        jumped = (hooked.join(hooked.select(F.col("node").alias("parent"), F.col("parent").alias("grand")), "parent")
                  .join(parents.select("node", F.col("parent").alias("before")), "node"))
        after = staged(jumped.select("node", F.col("grand").alias("parent"), "before"), "graph-parents")
        if after.filter(F.col("parent") != F.col("before")).isEmpty():
            return after.select("node", F.col("parent").alias("component"))
        parents = after.select("node", "parent")
