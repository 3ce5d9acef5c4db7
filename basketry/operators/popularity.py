"""Popularity baseline: the items bought by the most customers, minus what
each customer already owns.

It needs no model, so every personalised recommender should beat it; its
metrics are the floor that model comparisons are read against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def popular_items(lines: DataFrame) -> DataFrame:
    """Items ranked by distinct buyers (ties: smaller id) as
    ``(item_id, buyers, pop_rank)``.

    The rank is one global window over the items, so its size is the catalog,
    not the lines; the distinct count combines on the map side first.
    """
    per_item = (lines.filter(F.col("customer_id").isNotNull())
                .select("customer_id", "item_id").distinct()
                .groupBy("item_id").agg(F.count(F.lit(1)).alias("buyers")))
    return per_item.withColumn(
        "pop_rank", F.row_number().over(Window.orderBy(F.desc("buyers"), "item_id")))


def popularity_recommendations(popular: DataFrame, owned: DataFrame, customers: DataFrame,
                               n: int = 20) -> DataFrame:
    """For each customer, the ``n`` most popular items they do not own, as
    ``(customer_id, rank, item_id, score)`` with the buyer count as score.

    A customer owning ``o`` ranked items finds their ``n``-th unowned item at
    popularity rank ``n + o`` at the latest.  Each customer is expanded to
    those candidate ranks only, owned ranks are removed by an anti-join on
    ``(customer_id, pop_rank)`` and a rank filter keeps the first ``n``; no
    customer is paired with the whole catalog and no candidate is dropped.
    """
    owned_ranks = (owned.select("customer_id", "item_id").distinct()
                   .join(popular.select("item_id", "pop_rank"), "item_id")
                   .select("customer_id", "pop_rank"))
    counts = owned_ranks.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_o"))
    users = (customers.select("customer_id").filter(F.col("customer_id").isNotNull())
             .distinct().join(counts, "customer_id", "left"))
    slots = users.select("customer_id", F.explode(F.sequence(
        F.lit(1), F.lit(n) + F.coalesce("_o", F.lit(0)))).alias("pop_rank"))
    free = slots.join(owned_ranks, ["customer_id", "pop_rank"], "left_anti")
    first = Window.partitionBy("customer_id").orderBy("pop_rank")
    ranked = free.withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= n)
    return ranked.join(popular, "pop_rank").select(
        "customer_id", F.col("rank").cast("int").alias("rank"), "item_id",
        F.col("buyers").cast("double").alias("score"))
