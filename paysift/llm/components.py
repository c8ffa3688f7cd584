"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.common import settled


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest reachable ``id``) for every end of a link.

    ``links`` has ``a`` and ``b``. Each round points the neighbours of every
    vertex at the smallest of them, first the larger neighbours, then the smaller
    ones; the graph turns into stars in a number of rounds that grows with the
    logarithm of its size. Vertices with very many links are pre-aggregated.
    """
    edges = settled(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = larger.filter("a <> b").distinct()
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        smaller = down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
        edges = settled(smaller.filter("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before = now
