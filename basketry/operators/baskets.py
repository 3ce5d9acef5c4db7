"""Market baskets: the set of items bought on each invoice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.frames import materialize
from basketry.operators.products import keep_items, top_items


def invoice_items(lines: DataFrame) -> DataFrame:
    """Units and lines of each item on each invoice, computed once for rankings and baskets alike."""
    return materialize(lines.groupBy("invoice_id", "item_id").agg(
        F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("lines")))


def baskets(sold: DataFrame) -> DataFrame:
    """Per invoice, the sorted distinct items whose summed quantity on it is
    positive; invoices with an empty basket are absent."""
    return (sold.filter(F.col("invoice_id").isNotNull() & (F.col("units") > 0))
            .groupBy("invoice_id").agg(F.sort_array(F.collect_list("item_id")).alias("items")))


def baskets_min_count(lines: DataFrame, min_support_count: int = 10) -> DataFrame:
    """Baskets over the items found on at least ``min_support_count`` lines."""
    sold = invoice_items(lines)
    frequent = (sold.groupBy("item_id").agg(F.sum("lines").alias("lines"))
                .filter(F.col("lines") >= min_support_count).select("item_id"))
    return baskets(sold.join(frequent, "item_id", "left_semi"))


def baskets_top_products(lines: DataFrame, top_n: int = 500) -> DataFrame:
    """Baskets over the ``top_n`` items found on the most lines."""
    sold = invoice_items(lines)
    return baskets(keep_items(sold, top_items(sold, top_n, F.sum("lines"))))


def basket_stats(lines: DataFrame, basket_table: DataFrame) -> DataFrame:
    """Items and invoices before and after restriction, and the share of empty
    cells of the invoice-by-item matrix."""
    before = lines.agg(F.count_distinct("item_id").alias("items_before"),
                       F.count_distinct("invoice_id").alias("invoices_before"))
    items_after = (basket_table.select(F.explode("items").alias("item_id"))
                   .agg(F.count_distinct("item_id").alias("n")))
    after = basket_table.agg(F.count(F.lit(1)).alias("invoices_after"),
                             F.sum(F.size("items")).alias("cells"))
    return before.select(
        "items_before", "invoices_before",
        items_after.select("n").scalar().alias("items_after"),
        after.select("invoices_after").scalar().alias("invoices_after"),
        after.select("cells").scalar().alias("_cells"),
    ).withColumn("zero_share", F.lit(1.0) - F.try_divide(
        F.col("_cells").cast("double"),
        F.col("invoices_after").cast("double") * F.col("items_after").cast("double"))
    ).drop("_cells")
