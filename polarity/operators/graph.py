"""Connected components of links, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarity.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has ``a`` and ``b`` (of one type, no nulls), in any direction and number.
    Returns ``node`` and ``component``. In turns, every node's larger
    neighbours and its smaller ones are attached to the smallest of them, until
    only stars are left. That takes few rounds even for long chains, and groups
    are only ever aggregated to their minimum, so a hot node stays small.
    """
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        # Larger neighbours go to the smallest neighbour (or the node itself).
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # Then smaller ones, and the node itself.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct(F.col("a"), F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("l"))
        links = cut_lineage(small.select("l.a", "l.b").filter("a <> b").distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
        before = state
