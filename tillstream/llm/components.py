"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.frames import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest ``node`` that each linked node can reach, as ``root``.

    ``links`` has the integer columns a and b. Each round first points a node's
    larger neighbours at its smallest one, then its smaller neighbours, until
    all links are stars around the smallest node (Kiveris et al., "Connected
    Components in MapReduce and Beyond"). The number of links never grows and
    the rounds grow with the logarithm of the longest chain.
    """
    ordered = lambda a, b: (F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    stars = checkpointed(links.where("a <> b").select(*ordered("a", "b")).distinct())
    before = None
    while (state := _state(stars)) != before:
        before = state
        both = stars.union(stars.select("root", "node")).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
        large = both.where("other > node").join(smallest, "node").select(F.col("other").alias("node"), "root").distinct()
        smallest = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(smallest, "node").select(F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root"))
        stars = checkpointed(small.where("node <> root").distinct())
    return stars.union(stars.select("root", "root").distinct())


def _state(stars: DataFrame) -> tuple:
    """Tells one set of links from another: their number and the sum of their hashes."""
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first())
