"""Connected components of a graph of any size, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .files import settled


def components(links: DataFrame) -> DataFrame:
    """For links (a, b) between integers: each linked node and the smallest node it reaches.

    Alternates two steps until nothing changes: every node's larger neighbours, then its
    smaller ones, are tied to the smallest node among its neighbours. The graph ends as stars
    around the smallest nodes, after a number of rounds that grows with the logarithm of the
    longest path. Each round is written to the shared folder. Links with a null are ignored.
    """
    big, small = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = settled(links.where("a != b").select(big, small).distinct(), "links")
    before = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        upper = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = upper.groupBy("a").agg(F.min("b").alias("m"))
        lower = upper.join(least, "a").select(F.explode(F.array(F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        links = settled(lower.select("e.*").where("a != b").distinct(), "links")
