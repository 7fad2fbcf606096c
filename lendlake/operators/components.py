"""Connected groups of linked items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .materialize import staged


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) of all nodes that the undirected links
    ``a``, ``b`` join to another one.

    Alternates two steps until nothing changes: every node hands its larger neighbours, then
    its smaller ones, to the smallest it knows. Both keep the groups as they are, and the
    number of rounds grows with the logarithm of the longest chain. Each round is written, so
    plans stay short and a lost executor costs one round.
    """
    links = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        ends = F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))
        links = staged(links.join(least, "a").select(F.inline(ends)).where("a > b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
