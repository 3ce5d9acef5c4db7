"""One list per customer from the lists of several models, filled up with popular items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.frames import materialize
from basketry.operators.popularity import popular_items, popularity_recommendations
from basketry.operators.rules import top_k_per_group


def blend(lists: DataFrame, owned: DataFrame, n: int = 20) -> DataFrame:
    """Per customer, the ``n`` listed items they do not own with the greatest sum of 1 / rank over the models.

    ``lists`` holds rows (model, customer_id, rank, item_id).  An item that a model
    names twice for a customer counts at its best rank.
    """
    best = lists.filter("rank >= 1").groupBy("model", "customer_id", "item_id").agg(F.min("rank").alias("rank"))
    scored = best.groupBy("customer_id", "item_id").agg(F.round(F.sum(1 / F.col("rank")), 9).alias("score"))
    return top_k_per_group(scored.join(owned, ["customer_id", "item_id"], "left_anti"), "customer_id", n)


def serve(lists: DataFrame, lines: DataFrame, n: int = 20) -> DataFrame:
    """A list of up to ``n`` new items for every customer with a purchase or a stored list.

    Items from the models come first (``source`` is ``blend``), then those with the
    most buyers that the customer neither owns nor was given (``popular``, without
    score).  A customer who owns everything has no list.
    """
    owned = materialize(lines.select("customer_id", "item_id").distinct())
    blended = materialize(blend(lists, owned, n))
    customers = owned.select("customer_id").union(lists.filter("rank >= 1").select("customer_id")).distinct()
    given = blended.groupBy("customer_id").agg(F.count(F.lit(1)).cast("int").alias("given"))
    short = customers.join(given, "customer_id", "left").select("customer_id", F.coalesce("given", F.lit(0)).alias("given")) \
        .filter(F.col("given") < n)
    taken = owned.union(blended.select("customer_id", "item_id")).join(short, "customer_id", "left_semi")
    more = popularity_recommendations(popular_items(owned), taken, short, n).join(short, "customer_id").withColumn(
        "rank", F.col("rank") + F.col("given")).filter(F.col("rank") <= n)
    return blended.select("*", F.lit("blend").alias("source")).union(more.select(
        "customer_id", "rank", "item_id", F.lit(None).cast("double"), F.lit("popular")))
