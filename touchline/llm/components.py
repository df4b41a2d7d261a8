"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.sources.sinks import materialise


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _attach(neighbours: DataFrame, only_smaller: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node among them and itself.

    The minimum is combined before the shuffle and joined back, so a node with
    very many neighbours is never gathered in one task.
    """
    least = neighbours.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = neighbours.join(least, "a")
    if only_smaller:
        pairs = joined.select("b", "least").union(least.select(F.col("a").alias("b"), "least"))
    else:
        pairs = joined.where("b > a").select("b", "least")
    return pairs.where("b != least").select(F.col("least").alias("a"), "b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    `links` has the node ids `a` and `b`; direction, repeats, nulls and links of a
    node to itself do not matter.  Returns `node` and `component`, one row for
    each node with a link to another; no links give an empty table.

    Alternates two steps that hang nodes onto ever smaller neighbours until each
    component is a star around its smallest node, in a number of rounds that
    grows with the logarithm of the longest path.
    """
    stars = materialise(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                        .where("a < b").distinct())
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        hung = _attach(_both_ways(stars), only_smaller=False)
        smaller = hung.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        stars = materialise(_attach(smaller, only_smaller=True))
    members = stars.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return members.union(stars.select("a", "a").distinct())
