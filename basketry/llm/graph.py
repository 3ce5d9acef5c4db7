"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.frames import materialize


def components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every linked node that is not its component's smallest.

    ``links`` holds rows (a, b).  In turn, every node hands its larger and then
    its smaller neighbours to its smallest one, until only stars are left.  A hub
    is reduced to one row before it is joined, and nothing is collected.
    """
    pairs = materialize(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    before = None
    while (now := pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        pairs = both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = pairs.groupBy("a").agg(F.min("b").alias("low"))
        pairs = materialize(pairs.join(low, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                            .union(low.select("a", "low")).distinct())
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
