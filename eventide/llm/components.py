"""Connected components of links between documents, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.shared import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` ``(a, b)``; the smallest node names it.

    Alternates two steps until nothing changes: each node passes its smallest
    neighbour to its larger neighbours, then to its smaller ones. Links only ever
    move towards smaller nodes, so a long chain shrinks by half in a few rounds and
    a node with very many links is never listed in one place.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"),
                                                             F.col("least").alias("b"))
                 .where("a <> b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a"))
                                               .otherwise(F.col("b")).alias("a"),
                                               F.col("least").alias("b"))
                 .where("a <> b").distinct())
        after = stored(small)
        # Done when every node has one link, to a node that has none to a smaller one.
        stars = after.select("a").distinct().count() == after.count() and after.join(
            after.select(F.col("a").alias("b")), "b", "left_semi").isEmpty()
        edges = after
        if stars:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
