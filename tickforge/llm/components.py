"""Connected components of a graph given as edges, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.llm.work import salted_join, staged


def _star(pairs: DataFrame, larger: bool) -> DataFrame:
    """Link a node's neighbours to the smallest of them.  ``pairs`` holds (node, other)."""
    least = pairs.groupBy("node").agg(F.min("other").alias("least"))
    moved = salted_join(pairs, least, ["node"], "inner", spread=F.xxhash64("other"))
    if larger:
        kept = moved.where(F.col("other") > F.col("node")).select(
            F.col("other").alias("node"), F.least("least", "node").alias("root"))
    else:
        kept = moved.select(F.col("other").alias("node"), F.col("least").alias("root")).union(
            least.select("node", F.col("least").alias("root")))
    return kept.where(F.col("node") != F.col("root")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest node (``root``) of its component, for every node that is not its
    own root.  ``edges`` has two long columns; loops and repeats do not matter.

    Each pass links the neighbours of every node to the smallest one, first over all larger
    neighbours and then over all smaller ones, until nothing changes: a number of passes that
    grows with the logarithm of the longest chain.  A node's neighbours are never gathered.
    """
    a, b = edges.columns
    links = staged(edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(), "links")
    state = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return links
        state = found
        both = links.select("node", F.col("root").alias("other"))
        both = both.union(both.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _star(both, True)
        links = staged(_star(large.select("node", F.col("root").alias("other")), False), "links")
