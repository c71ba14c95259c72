"""Connected components of a large graph, in DataFrame steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.corpus import stored


def link_sum(links: DataFrame) -> tuple:
    """A summary that changes when the links do."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest node, for links ``(a, b)``.

    Every step hangs the neighbours of a node on the smallest of them, first the
    larger neighbours, then the smaller ones, until only stars are left; the
    number of steps grows with the logarithm of the longest path.  Each step is
    written to the shared folder.  A node with very many links costs one row per
    link, and adaptive execution splits it.  Links of a node to itself and links
    with null ends are ignored.
    """
    now = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before, state = None, link_sum(now)
    while state != before:
        both = now.unionAll(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        now = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = now.groupBy("a").agg(F.min("b").alias("least"))
        now = stored(now.join(least, "a").select(F.explode(F.array(F.struct("a", "least"), F.struct(F.col("b").alias("a"), "least"))).alias("link"))
                     .select("link.a", F.col("link.least").alias("b")).filter("a <> b").distinct(), "links")
        before, state = state, link_sum(now)
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(now.select("b", "b").distinct())
