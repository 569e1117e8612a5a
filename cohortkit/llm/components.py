"""Connected components of large graphs by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.scratch import rewritten


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Links neighbours to the smallest node around: of ``large`` those above it, or all below and itself."""
    smallest = rewritten(edges.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root")), "stars")
    joined = edges.join(smallest, "node")
    linked = joined.where("other > node" if larger_only else "other != root").select(F.col("other").alias("node"), F.col("root").alias("other"))
    return linked if larger_only else linked.unionByName(smallest.select("node", F.col("root").alias("other")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every node with a smaller one.

    ``edges`` links the columns ``a`` and ``b`` of an orderable type; direction, repeats and loops
    don't matter. Each pass writes its edges, whose number never grows; the number of passes grows
    with the logarithm of the longest path. Roots themselves and nodes without edges are left out.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    links, before = rewritten(links.distinct(), "links"), None
    while True:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _to_smallest(both, larger_only=True).distinct()
        links = rewritten(_to_smallest(rewritten(large, "links"), larger_only=False).distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select("node", F.col("other").alias("root"))
        before = state
