"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of ``links`` (a, b) other than its component's smallest a row (node, label).

    ``label`` is the smallest node of the component. Each round hangs the
    neighbours of a node on the smallest of them, first the larger neighbours and
    then the smaller ones, so that components shrink to stars in a number of
    rounds that grows with the logarithm of their size. Only smallest values are
    gathered per node, never its neighbours. Rounds are written to the checkpoint
    folder. A link of a node with itself has no effect.
    """
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("label"))
    stars = stars.distinct().checkpoint()
    before = None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "label"))).first()
        if state == before:
            return stars
        before = state
        both = stars.union(stars.select("label", "node"))
        least = both.groupBy("node").agg(F.min("label").alias("low")).select(
            "node", F.least("node", "low").alias("low"))
        larger = (both.join(least, "node").where("label > node")
                  .select(F.col("label").alias("node"), F.col("low").alias("label")).distinct())
        least = larger.groupBy("node").agg(F.min("label").alias("low"))
        stars = (larger.join(least, "node").where("label <> low").select(F.col("label").alias("node"), "low")
                 .union(least).toDF("node", "label").distinct().checkpoint())
