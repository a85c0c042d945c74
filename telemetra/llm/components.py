"""Connected components of a graph given as links, in rounds of joins and sums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(links: DataFrame, both_ways: bool) -> DataFrame:
    """Tie the neighbours of each node to its smallest one (Kiveris et al., 2014: large-star, small-star)."""
    if both_ways:
        around = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    tied = around.join(least, "a")
    if both_ways:
        out = tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b")))
    return out.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """For each node that occurs in ``links`` (a, b: long), the smallest node of its component.

    Returns node and root. Links from a node to itself and repeated links are
    allowed; nodes with no other link aren't listed. The number of rounds grows
    with the logarithm of the longest chain, and each round is checkpointed.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        links = _star(_star(links, both_ways=True), both_ways=False).checkpoint()
        # Both sums stay the same only once every node hangs on its root.
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
