"""Item rankings and the top-product restriction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.frames import materialize


def top_items(rows: DataFrame, n: int, measure: Column) -> DataFrame:
    """The ``n`` items with the largest ``measure`` (an aggregate over ``rows``),
    ties by smaller ``item_id``.

    The result has at most ``n`` rows, so joins may broadcast it.
    """
    per_item = rows.groupBy("item_id").agg(measure.alias("_measure"))
    return (per_item.orderBy(F.desc("_measure"), F.asc("item_id")).limit(n)
            .select("item_id"))


def keep_items(rows: DataFrame, items: DataFrame) -> DataFrame:
    """Rows whose item is in ``items``, a table of bounded size."""
    return rows.join(F.broadcast(items), "item_id", "left_semi")


def filter_top_products(clean: DataFrame, top_n: int = 500) -> DataFrame:
    """Clean lines of the ``top_n`` items with the largest summed quantity.

    The lines are computed once, for the ranking and for the result; hand in
    only the columns needed.
    """
    clean = materialize(clean)
    return keep_items(clean, top_items(clean, top_n, F.sum("quantity")))


def product_filter_report(clean: DataFrame, top_n: int = 500) -> DataFrame:
    """Items and lines before and after the top-product filter."""
    per_item = materialize(clean.groupBy("item_id").agg(
        F.sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("lines")))
    kept = top_items(per_item, top_n, F.sum("quantity")).withColumn("_kept", F.lit(True))
    flagged = per_item.join(F.broadcast(kept), "item_id", "left")
    return flagged.agg(
        F.count("item_id").alias("items_before"),
        F.count(F.when(F.col("_kept"), F.col("item_id"))).alias("items_after"),
        F.coalesce(F.sum("lines"), F.lit(0)).alias("lines_before"),
        F.coalesce(F.sum(F.when(F.col("_kept"), F.col("lines"))), F.lit(0)).alias("lines_after"),
    ).withColumn("pct_lines_kept",
                 F.try_divide(100.0 * F.col("lines_after"), F.col("lines_before")))
