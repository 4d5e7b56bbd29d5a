"""Connected components of a graph that lives in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.staging import Staging


def components(edges: DataFrame, staging: Staging) -> DataFrame:
    """Smallest node of the component of every node that has an edge: node, root.

    ``edges`` has the columns a and b. Rounds of two steps link each node's larger
    neighbours, and then its smaller ones, to the smallest neighbour, until every
    component is a star. Neighbours are never gathered: each step is a minimum per node
    and a join.
    """
    pairs = edges.where(F.col("a") != F.col("b"))
    links = staging.keep(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        down = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(down, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        after = staging.keep(small.unionByName(down.select("a", F.col("m").alias("b"))).distinct())
        staging.drop(links)
        links = after
        # Stars at last: every node has one link, and no node links to one that has a link.
        sides = links.select(F.col("a").alias("node"), F.lit(1).alias("up")).unionByName(links.select(F.col("b").alias("node"), F.lit(0).alias("up")))
        unfinished = sides.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("least")).where("up > 1 or (up = 1 and least = 0)")
        if unfinished.isEmpty():
            break
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots.select("node", F.col("node").alias("root")))
