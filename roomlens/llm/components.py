"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomlens.session import materialise


def local_stars(values: np.ndarray, pairs: list[np.ndarray]) -> np.ndarray:
    """Linked values as ``(smallest value of the group, value)``: one row for each value, not for each link."""
    a, b = np.concatenate(pairs, axis=1) if pairs else np.empty((2, 0), np.int64)
    apart = values[a] != values[b]
    a, b = a[apart], b[apart]
    ranks = np.argsort(np.argsort(values, kind="stable"), kind="stable")
    root = ranks.copy()
    by_rank = np.argsort(ranks)
    while len(a):
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        root = np.minimum(root, root[by_rank[root]])
        if (before == root).all():
            break
    moved = root != ranks
    return np.stack((values[by_rank[root[moved]]], values[moved]))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; root is the component's smallest node.

    Every round links all neighbours of a node to the smallest of them, first
    those above the node and then those below, until nothing changes. The number of
    links never grows, and rounds grow with the logarithm of the longest
    chain. Each round is checkpointed.
    """
    edges = materialise(links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    while True:
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("next")).union(edges.select("low", "high"))
        least = both.groupBy("node").agg(F.min("next").alias("least"))
        above = both.where("next > node").join(least, "node").select(F.col("next").alias("high"), F.least("least", "node").alias("low")).distinct()
        smallest = above.groupBy("high").agg(F.min("low").alias("least"))
        below = above.join(smallest, "high")
        joined = below.where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        new = materialise(below.select("high", F.col("least").alias("low")).union(joined).distinct())
        settled = new.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if settled == edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first():
            break
        edges = new
    return new.select(F.col("high").alias("node"), F.col("low").alias("root")).union(new.select("low", "low").distinct())
