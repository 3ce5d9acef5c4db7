"""Vectors for items that a stored model does not know, from the items they are bought with."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _length(vector: Column) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows (item_id, vector) scaled to length 1, without vectors that are zero or hold anything but finite numbers."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.filter(finite & F.exists("vector", lambda x: x != 0))
            .select("item_id", F.col("vector").cast("array<double>").alias("vector"))
            .withColumn("vector", F.transform("vector", lambda x: x / _length(F.col("vector")))))


def fold_in_items(lines: DataFrame, vectors: DataFrame) -> DataFrame:
    """Rows (item_id, invoices, known_items, vector) for items without a usable vector that share an invoice with one.

    Each known item counts by the share of its invoices that hold the new item.
    Vectors have length 1; one whose parts cancel out stays zero.
    """
    known = usable_vectors(vectors)
    sold = lines.select("invoice_id", "item_id").distinct()
    old = sold.join(known.select("item_id"), "item_id", "left_semi")
    together = sold.join(known.select("item_id"), "item_id", "left_anti").join(
        old.withColumnRenamed("item_id", "known_id"), "invoice_id")
    shared = together.groupBy("item_id", "known_id").agg(F.count(F.lit(1)).alias("shared"))
    invoices = together.select("item_id", "invoice_id").distinct().groupBy("item_id").agg(F.count(F.lit(1)).alias("invoices"))
    parts = (shared.join(old.groupBy(F.col("item_id").alias("known_id")).agg(F.count(F.lit(1)).alias("sold")), "known_id")
             .join(known.withColumnRenamed("item_id", "known_id"), "known_id"))
    summed = parts.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("known_items"),
        vector_to_array(Summarizer.sum(array_to_vector("vector"), F.col("shared") / F.col("sold"))).alias("vector"))
    length = _length(F.col("vector"))
    return summed.join(invoices, "item_id").select("item_id", "invoices", "known_items", F.when(
        length > 0, F.transform("vector", lambda x: x / length)).otherwise(F.col("vector")).alias("vector"))
