"""Groups of rows that are linked directly or through others, for graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomlens.session import materialise


def _fingerprint(edges: DataFrame) -> tuple:
    rows: list[Column] = [F.count(F.lit(1)), F.sum(F.xxhash64("child", "parent").cast("decimal(38,0)"))]
    return tuple(edges.agg(*rows).first())


def smallest_linked(links: DataFrame) -> DataFrame:
    """``(node, root)`` for each node of ``links(a, b)`` that is linked to a smaller one; root is the smallest it can reach.

    In each pass a node hands its smallest neighbour to all its other neighbours, and keeps
    only the link to that one. Passes grow with the logarithm of the longest
    chain, and each is checkpointed, so a lost executor repeats one pass at most.
    """
    edges = materialise(links.where("a <> b").select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent")).distinct())
    state = _fingerprint(edges)
    while True:
        # Larger neighbours first move to the smallest neighbour of the node they share ...
        lowest = edges.groupBy(F.col("child").alias("node")).agg(F.min("parent").alias("lowest"))
        lifted = edges.join(lowest, edges["parent"] == lowest["node"], "left").select("child", F.coalesce("lowest", "parent").alias("parent"))
        # ... then all smaller neighbours of a node are tied to the smallest of them.
        lowest = lifted.groupBy("child").agg(F.min("parent").alias("lowest"))
        tied = lifted.join(lowest, "child").where("parent > lowest").select(F.col("parent").alias("child"), F.col("lowest").alias("parent"))
        edges = materialise(lowest.select("child", F.col("lowest").alias("parent")).union(tied).distinct())
        before, state = state, _fingerprint(edges)
        if state == before:
            return edges.select(F.col("child").alias("node"), F.col("parent").alias("root"))
