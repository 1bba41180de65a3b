"""Connected components of a graph that is only a table of links.

Each round points every node at the smallest node it can see: first the larger neighbours of each node,
then the smaller ones. Links turn into stars around the smallest node of each component in a number of
rounds that grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.sources.scratch import Scratch


def _point(links: DataFrame) -> DataFrame:
    """Link the neighbours of each node in `links` (node, near) to the smallest of them and the node."""
    least = links.groupBy("node").agg(F.min("near").alias("least")).withColumn("least", F.least("least", "node"))
    return links.join(least, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b): component is the smallest node reachable.

    Links to itself only name a node; nulls are left out. Every round writes its links to the shared
    checkpoint folder, so a lost executor costs that round at most.
    """
    scratch = Scratch("links")
    given = scratch.keep(links.where("a is not null and b is not null").select("a", "b").distinct())
    links = scratch.keep(given.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.select(F.col("a").alias("node"), F.col("b").alias("near")).union(links.select("b", "a"))
        large = _point(both).where("near > node").select(F.col("near").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        down = _point(large.select(F.col("a").alias("node"), F.col("b").alias("near")))
        small = down.select(F.col("near").alias("a"), F.col("least").alias("b")).union(down.select("node", "least")).where("a <> b").distinct()
        last, links = links, scratch.keep(small)
        scratch.drop(last)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    nodes = given.select(F.col("a").alias("node")).union(given.select("b")).distinct()
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return scratch.finish(nodes.join(stars, "node", "left").select("node", F.coalesce("component", "node").alias("component")))
