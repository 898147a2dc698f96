"""Connected components of a large link table, as DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldkpi.sources.tables import durable


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that a link touches.

    ``links`` has columns ``a`` and ``b`` of one orderable type; either order,
    repeats and self links are fine. Returns ``node`` and ``component``, which is
    the smallest node that links lead to. Each turn points every node at the
    smallest node it knows of, first from its larger neighbours and then from its
    smaller ones, so the distance to the smallest node shrinks geometrically.
    Links are checkpointed after each turn, and only a count reaches the driver.
    """
    edges = durable(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct())
    while True:
        ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = ends.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        upward = (ends.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        upward = upward.distinct()
        lowest = upward.groupBy("a").agg(F.min("b").alias("low"))
        inward = (upward.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                  .unionByName(lowest.select("a", F.col("low").alias("b"))).distinct())
        after = durable(inward)
        # A settled table is a set of stars: no node points twice, or both points and is pointed at.
        twice = after.groupBy("a").count().where("count > 1").select("a")
        chained = after.select(F.col("b").alias("a")).join(after, "a", "left_semi")
        settled = twice.unionByName(chained).limit(1).count() == 0
        edges = after
        if settled:
            break
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())
