"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.common import checkpointed


def _large_star(links: DataFrame) -> DataFrame:
    """Every node links its larger neighbours to the smallest node it knows."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Every node links itself and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a``, ``b``) but the roots themselves.

    The root is the smallest node of the component. The number of links never
    grows, minima are combined before each shuffle, and each round is
    checkpointed, so a lost executor costs at most one round.
    """
    a, b = F.greatest("a", "b"), F.least("a", "b")
    stars = checkpointed(links.where("a <> b").select(a.alias("a"), b.alias("b")).distinct())
    before = None
    while (now := stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()) != before and now[0]:
        before = now
        stars = checkpointed(_small_star(_large_star(stars)))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
