"""Connected components of a graph of links, by repeated grouping and joining."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``member`` and ``root`` (the smallest member reachable) for every end of a link (a, b).

    Alternates two steps until nothing changes: every node's larger neighbours move to its smallest
    neighbour, then its smaller ones do (large-star and small-star). Links collapse into stars around
    each root within about log(longest chain) passes; only counts and a checksum reach the driver.
    Links with a null end and links from a node to itself are ignored.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    links = saved(links.where("a != b").select(high.alias("a"), low.alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        larger = (both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
                  .distinct())
        # Every link now points from a node to a smaller one; a node's smaller neighbours meet too.
        smallest = larger.groupBy("a").agg(F.min("b").alias("root"))
        met = larger.join(smallest, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = saved(met.unionAll(smallest.select("a", F.col("root").alias("b"))).distinct(), "links")
        after = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("member"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("member"), F.col("b").alias("root")).unionAll(roots)
