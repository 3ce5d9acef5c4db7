"""What customers buy again, and what they take up next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.frames import materialize
from basketry.operators.pair_counts import customers_in_order, placed_items

# Items meet in parts of this many, every two parts in a task of their own.
ITEMS_A_PART = 512


def regular_items(lines: DataFrame, n: int = 20) -> DataFrame:
    """Per customer, the ``n`` items on most of their invoices, as (customer_id, rank, item_id, purchases, last_ts).

    Ties go to the item bought last, then to the smaller id.
    """
    visits = lines.groupBy("customer_id", "item_id", "invoice_id").agg(F.max("invoice_ts").alias("last_ts"))
    items = visits.groupBy("customer_id", "item_id").agg(F.count(F.lit(1)).alias("purchases"), F.max("last_ts").alias("last_ts"))
    best = Window.partitionBy("customer_id").orderBy(F.desc("purchases"), F.desc("last_ts"), "item_id")
    return (items.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= n)
            .select("customer_id", "rank", "item_id", "purchases", "last_ts"))


def next_purchases(lines: DataFrame, percent: int = 1, n: int = 10, items_a_part: int = ITEMS_A_PART) -> DataFrame:
    """Per item, the ``n`` items that customers most typically buy for the first time after it, and how many days later.

    A pair counts if at least ``percent`` of all customers took it up in that
    order, so only items with as many buyers are paired.  Pairs rank by
    confidence times lift, rounded to nine decimals, ties by smaller id.
    """
    first = materialize(lines.groupBy("customer_id", "item_id").agg(F.min("invoice_ts").alias("ts")))
    everyone = first.agg(F.count_distinct("customer_id")).first()[0]
    buyers = placed_items(first.filter("item_id is not null").groupBy("item_id").agg(F.count(F.lit(1)).alias("buyers"))
                          .filter(100 * F.col("buyers") >= percent * everyone))
    owned = materialize(first.join(buyers, "item_id").select("customer_id", "at", "ts"))
    pairs = customers_in_order(owned, buyers, -(-percent * everyone // 100), items_a_part)
    scored = (pairs.join(buyers, "at")
              .join(buyers.select(F.col("at").alias("other"), F.col("item_id").alias("next_item_id"), F.col("buyers").alias("others")),
                    "other")
              .withColumn("share", F.col("customers") / F.col("buyers"))
              .withColumn("score", F.round(F.col("share") / (F.col("others") / F.lit(everyone)) * F.col("share"), 9)))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "next_item_id")
    kept = materialize(scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= n))
    return kept.join(_median_days(owned, kept), ["at", "other"]).select(
        "item_id", "rank", "next_item_id", "customers", "share", "score", "median_days")


def _median_days(owned: DataFrame, pairs: DataFrame) -> DataFrame:
    """Rows (at, other, median_days): how many days after ``at`` the customers who took up both in this order took up ``other``."""
    one = owned.join(F.broadcast(pairs.select("at", "other")), "at")
    then = owned.select("customer_id", F.col("at").alias("other"), F.col("ts").alias("then"))
    days = F.date_diff(F.to_date("then"), F.to_date("ts")).alias("days")
    times = (one.join(then, ["customer_id", "other"]).filter("ts < then").groupBy("at", "other", days)
             .agg(F.count(F.lit(1)).alias("times")))
    return times.groupBy("at", "other").agg(F.percentile("days", F.lit(0.5), F.col("times")).alias("median_days"))
