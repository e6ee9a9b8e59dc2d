"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmart.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of the links (``a``, ``b``): the smallest node of its component.

    Links are pulled towards the smallest neighbour in turns: first every larger neighbour of a node is linked to
    the node's smallest neighbour, then every smaller one is. Each turn keeps the components and shortens the paths,
    so their number grows with the logarithm of the longest path. It ends when each component is a star.
    The joins sort both sides: the links fill small files long after they have become too many to broadcast.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while (state := _state(links)) != before:
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(lowest.hint("merge"), "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.where("a != b").distinct()
        # Now every link runs from a node to a smaller one.
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest.hint("merge"), "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
        links = stored(smaller.unionByName(lowest.withColumnRenamed("low", "b")).distinct(), "links")
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _state(links: DataFrame) -> tuple:
    """Two sums that tell one set of links from another."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
