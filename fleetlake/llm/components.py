"""Connected components of a graph given as links, by rounds of re-linking to the least neighbour.

Each round links every node's greater neighbours, and then its lesser ones, to the least node in
reach. The number of links never grows, and a few rounds leave each component as a star around its
least node. Nothing is collected; each round is written to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from fleetlake.session import checkpoint_root


def _relinked(links: DataFrame, greater: bool) -> DataFrame:
    """``a, b`` with a > b: the greater (or lesser) neighbours of every node, linked to the least one in reach."""
    if greater:
        near = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = links
    least = near.groupBy("a").agg(F.min("b").alias("_least")).withColumn("_least", F.least("a", "_least"))
    joined = near.join(least, "a")
    if greater:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("_least").alias("b")).distinct()
    moved = joined.where("b <> _least").select(F.col("b").alias("a"), F.col("_least").alias("b"))
    return moved.union(least.select("a", F.col("_least").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` of every node that ``links`` (``a, b``, any order) names; the component is its least node."""
    checkpoint_root(links.sparkSession)
    state = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    now = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now, before = now.checkpoint(), None
    while True:
        now = _relinked(_relinked(now, greater=True), greater=False).checkpoint()
        after = now.agg(state.alias("s")).first()["s"]
        if after == before:
            break
        before = after
    stars = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
