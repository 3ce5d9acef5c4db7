"""Profiles of the line table and headline sales aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.frames import one_row, scalar
from basketry.functions.histogram import equal_width_histogram
from basketry.functions.quantiles import exact_quantiles


def column_profile(lines: DataFrame) -> DataFrame:
    """Type name, non-null and null counts of every column, in one scan."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(lines.columns)]
    rows = F.array(*[F.struct(F.lit(f.name).alias("column"),
                              F.lit(f.dataType.simpleString()).alias("data_type"),
                              F.col(f"_nn{i}").alias("non_null"),
                              (F.col("_rows") - F.col(f"_nn{i}")).alias("nulls"))
                     for i, f in enumerate(lines.schema.fields)])
    return lines.agg(*aggs).select(F.inline(rows))


NUMERIC_COLUMNS = ["quantity", "unit_price", "customer_id"]


def describe_columns(lines: DataFrame, columns=None) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per
    numeric column, ignoring nulls and NaN.

    The moments come from one aggregate; the quartiles from
    :func:`exact_quantiles`, which never holds a column's distinct values in
    one task (an id column has as many as there are customers).
    """
    columns = columns or NUMERIC_COLUMNS
    spark = lines.sparkSession
    values = {c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))
              for c in columns}
    aggs = []
    for i, c in enumerate(columns):
        v = values[c]
        aggs += [F.count(v).alias(f"count{i}"), F.avg(v).alias(f"mean{i}"),
                 F.stddev_samp(v).alias(f"std{i}"), F.min(v).alias(f"min{i}"),
                 F.max(v).alias(f"max{i}")]
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"count{i}").alias("count"),
                              F.col(f"mean{i}").alias("mean"), F.col(f"std{i}").alias("std"),
                              F.col(f"min{i}").alias("min"), F.col(f"max{i}").alias("max"))
                     for i, c in enumerate(columns)])
    moments = lines.agg(*aggs).select(F.inline(rows))
    long = lines.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), values[c].alias("value")) for c in columns])))
    found = exact_quantiles(long, [0.25, 0.5, 0.75])
    quartiles = spark.createDataFrame(
        [(c, *found.get(c, [None, None, None])) for c in columns],
        "column string, q25 double, q50 double, q75 double")
    return moments.join(F.broadcast(quartiles), "column").select(
        "column", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def dataset_overview(clean: DataFrame) -> DataFrame:
    return clean.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("item_id").alias("items"),
        F.count_distinct("invoice_id").alias("invoices"),
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
    )


def approx_dataset_overview(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts; ``rsd`` 0.01 keeps errors far below 5%."""
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("customer_id", rsd).alias("customers"),
        F.approx_count_distinct("item_id", rsd).alias("items"),
        F.approx_count_distinct("invoice_id", rsd).alias("invoices"),
    )


def top_sellers(clean: DataFrame, n: int = 20) -> DataFrame:
    per_text = (clean.filter(F.col("description").isNotNull())
                .groupBy("description").agg(F.sum("quantity").alias("quantity")))
    top = per_text.orderBy(F.desc("quantity"), F.asc("description")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("quantity"), F.asc("description")))
    return top.select(rank.alias("rank"), "description", "quantity")


def purchases_per_customer(clean: DataFrame) -> DataFrame:
    return clean.groupBy("customer_id").agg(F.count_distinct("invoice_id").alias("invoices"))


def products_per_invoice(clean: DataFrame) -> DataFrame:
    return (clean.filter(F.col("invoice_id").isNotNull())
            .groupBy("invoice_id").agg(F.count_distinct("item_id").alias("items")))


def monthly_revenue(clean: DataFrame) -> DataFrame:
    month = F.trunc(F.to_date("invoice_ts"), "month")
    return clean.groupBy(month.alias("month")).agg(
        F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"))


def sales_summary(clean: DataFrame) -> DataFrame:
    per_customer = purchases_per_customer(clean).agg(
        F.avg("invoices").alias("mean"), F.median("invoices").alias("median"))
    per_invoice = products_per_invoice(clean).agg(F.avg("items").alias("mean"))
    revenue = clean.agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("total"))
    return one_row(
        clean.sparkSession,
        mean_invoices_per_customer=scalar(per_customer, "mean").cast("double"),
        median_invoices_per_customer=scalar(per_customer, "median").cast("double"),
        mean_items_per_invoice=scalar(per_invoice, "mean").cast("double"),
        total_revenue=scalar(revenue, "total").cast("double"),
    )


def purchase_histograms(clean: DataFrame, bins: int = 50) -> DataFrame:
    values = (purchases_per_customer(clean)
              .select(F.lit("invoices_per_customer").alias("measure"),
                      F.col("invoices").alias("value"))
              .unionByName(products_per_invoice(clean)
                           .select(F.lit("items_per_invoice").alias("measure"),
                                   F.col("items").alias("value"))))
    return equal_width_histogram(values, bins)


def approx_basket_size_quantiles(clean: DataFrame,
                                 probabilities=(0.1, 0.25, 0.5, 0.75, 0.9, 0.99),
                                 accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantiles of items per invoice; rank error at most
    ``1 / accuracy`` of the count."""
    sizes = products_per_invoice(clean)
    probs = [float(p) for p in probabilities]
    q = sizes.agg(F.percentile_approx("items", probs, accuracy).alias("q"))
    return q.select(F.inline(F.arrays_zip(
        F.array(*[F.lit(p) for p in probs]).alias("p"),
        F.col("q").cast("array<bigint>").alias("value"))))
