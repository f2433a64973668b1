"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.storage import settled


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: columns node and component.

    ``links`` has columns a and b, of one type.  In turn, every node's larger and smaller
    neighbours are tied to its smallest neighbour until nothing changes; this takes about
    the logarithm of the longest path in rounds, and no round gathers a node's neighbours
    in one place.
    """
    edges = settled(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a != b").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select("b", "m").where("b != m")
                 .union(least.select(F.col("a").alias("b"), "m")).distinct())
        edges = settled(small.toDF("a", "b"), "links")
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = after
