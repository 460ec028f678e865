"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.texts import kept


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) of every node with a link to another.

    Takes links (a, b) in any direction, repeated or not. Rounds of hooking every node's neighbours
    to its smallest neighbour: first the larger ones, then the smaller ones. Each round is written to
    the shared folder; the rounds grow with the logarithm of the longest path.
    """
    pairs = kept(links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                 .distinct(), "links")
    before = None
    while True:
        now = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
                pairs.select("lo", "lo").distinct())
        before = now
        both = pairs.select(F.col("hi").alias("node"), F.col("lo").alias("near")).union(pairs.select("lo", "hi"))
        least = both.groupBy("node").agg(F.min("near").alias("least")).select("node", F.least("node", "least").alias("least"))
        larger = (both.join(least, "node").where("near > node")
                  .select(F.col("near").alias("hi"), F.col("least").alias("lo")).distinct())
        least = larger.groupBy("hi").agg(F.min("lo").alias("least"))
        smaller = larger.join(least, "hi")
        pairs = kept(smaller.where("lo <> least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
                     .union(least.select("hi", "least")).distinct(), "links")
