"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailscope.llm.text import kept_table


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``links`` (columns ``a``, ``b``).

    Large-star and small-star steps alternate: each node's neighbours are linked
    to the smallest of them, first the larger and then the smaller ones, until
    only stars are left. That takes a number of steps that grows with the
    logarithm of the longest chain. Each step is a map-side combined minimum
    and a join, so no task holds all neighbours of one node.
    """
    links = kept_table(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    before = None
    while (now := _state(links)) != before:
        before = now
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        large = kept_table(large, "links")
        smallest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(smallest, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = kept_table(small.union(smallest).distinct(), "links")
    centres = links.select("b").distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres.select("b", "b"))
