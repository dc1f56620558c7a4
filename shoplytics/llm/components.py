"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for links ``a``, ``b`` of longs.

    Each round links every node to the smallest node that it or a neighbour
    knows, then jumps from there to that node's own smallest. A chain thus
    halves each round, so that its length costs only its logarithm in rounds.
    Neighbours are reduced to a minimum before any shuffle and never listed.
    The loop ends when a round changes nothing.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    known = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        offered = both.join(known, both.b == known.node).groupBy(F.col("a").alias("at_node")).agg(F.min("component").alias("new"))
        nearer = known.join(offered, known.node == offered.at_node).select(
            "node", F.col("component").alias("was"), F.least("component", "new").alias("component")
        )
        jumps = known.select(F.col("node").alias("via"), F.col("component").alias("beyond"))
        moved = stored(
            nearer.join(jumps, nearer.component == jumps.via).select("node", "was", F.least("component", "beyond").alias("component")),
            "labels",
        )
        known = moved.select("node", "component")
        if moved.where("component < was").isEmpty():
            return known
