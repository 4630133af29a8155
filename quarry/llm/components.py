"""Connected components of a link table, by alternating star contraction.

Each round points every node's neighbours at the smallest node around it, first for
larger neighbours, then for smaller ones. Chains shrink quickly and every component ends
as a star around its smallest node. Rounds are staged on shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import staged


def _around_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours (the larger ones, or the smaller ones and itself) to the smallest of them."""
    both = links if not larger else links.union(links.select("b", "a")).toDF("a", "b")
    least = staged(both.groupBy("a").agg(F.min("b").alias("least")))
    moved = both.join(least, "a")
    if larger:
        pairs = moved.where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
    else:
        pairs = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.toDF("a", "b"))
    return pairs.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node of its component: (`node`, `component`).

    `links` holds two columns of comparable ids; direction, repeats and self-links don't matter.
    """
    a, b = links.columns
    now = staged(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct())
    state = None
    while True:
        after = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == state:
            return now.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).union(
                now.select("b", "b").distinct())
        state, now = after, staged(_around_smallest(staged(_around_smallest(now, True)), False))
