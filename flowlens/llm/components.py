"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.storage import written


def _hang_on_smallest(links: DataFrame) -> DataFrame:
    """Large star: every larger neighbour of a node points to its smallest neighbour."""
    both = links.select("u", "v").union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("low"))
    hung = both.join(smallest, "u").where(F.col("v") > F.col("u"))
    return hung.select(F.col("v").alias("u"), F.least("u", "low").alias("v"))


def _join_below(links: DataFrame) -> DataFrame:
    """Small star: a node and its smaller neighbours point to the smallest of them."""
    smallest = links.groupBy("u").agg(F.min("v").alias("low"))
    below = links.join(smallest, "u").where(F.col("v") != F.col("low"))
    return below.select(F.col("v").alias("u"), F.col("low").alias("v")).union(
        smallest.select("u", F.col("low").alias("v"))
    )


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Return ``node, component`` for every node that has a link.

    ``component`` is the smallest node reachable.  Each pass is a pair of
    grouped minimums and joins over the links alone, written before the next
    pass; a chain of n links takes about log(n) passes.  Links to itself,
    repeated links and links with a null end add nothing.
    """
    ends = links.where(F.col(left) != F.col(right))
    stars = written(
        ends.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v")).distinct(), "links"
    )

    def digest(df: DataFrame) -> tuple:
        # Bounded by 2**44 so that the sum stays exact in a long.
        mark = F.sum(F.shiftrightunsigned(F.xxhash64("u", "v"), 20))
        return tuple(df.agg(F.count(F.lit(1)), mark).first())

    before, now = None, digest(stars)
    while now[0] and now != before:
        stars = written(_join_below(_hang_on_smallest(stars)).distinct(), "stars")
        before, now = now, digest(stars)
    roots = stars.select(F.col("v").alias("u"), "v").distinct()
    return stars.union(roots).select(F.col("u").alias("node"), F.col("v").alias("component"))
