"""Connected components of a link table, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def _starred(links: DataFrame, smaller: bool) -> DataFrame:
    """Hang the neighbours of every node onto the least node among them and itself.

    ``smaller`` moves the neighbours below a node and the node itself, otherwise those above it.
    """
    near = links if smaller else links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    near = near.select(F.col("high").alias("node"), F.col("low").alias("other"))
    least = near.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("least", "node"))
    joined = near.join(least, "node")
    if smaller:
        moved = joined.select(F.col("other").alias("high"), F.col("least").alias("low")) \
            .unionByName(least.select(F.col("node").alias("high"), F.col("least").alias("low")))
    else:
        moved = joined.filter("other > node").select(F.col("other").alias("high"), F.col("least").alias("low"))
    return moved.filter("high > low").distinct()


def components(links: DataFrame) -> DataFrame:
    """Every linked node with the least node that can be reached from it.

    ``links`` has the columns low < high. Alternating rounds hang larger and smaller neighbours
    onto their least neighbour until each component is one star; the number of rounds grows with
    the logarithm of the longest path. Each round is checkpointed, so a lost executor costs one round.
    Returns node, root; nodes without links don't appear.
    """
    links, before = links.select("high", "low").distinct().checkpoint(), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        links = _starred(_starred(links, False), True).checkpoint()
    stars = links.select(F.col("high").alias("node"), F.col("low").alias("root"))
    return stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct())
