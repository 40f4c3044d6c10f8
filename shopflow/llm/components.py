"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.frames import stored


def _towards_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link a node's neighbours to the least of them and the node itself: the larger ones only, or the others."""
    both = links.select("a", "b") if not larger_only else links.select("a", "b").union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    linked = both.join(least, "a")
    if larger_only:
        moved = linked.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            linked.select("a", F.col("least").alias("b")))
    return moved.filter("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b); a component is named by its smallest node.

    Each round links all larger neighbours of a node to its least neighbour,
    then all smaller ones, until every node is linked to the least of its
    component and to nothing else. Long chains halve from round to round, and
    a node with many neighbours is never gathered into one place.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b"), F.col("b")).distinct())
        before = state
        links = stored(_towards_least(_towards_least(links, larger_only=True), larger_only=False), "links")
