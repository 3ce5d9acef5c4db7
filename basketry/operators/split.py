"""Train and test splits of clean lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.frames import scalar


def temporal_cutoff(lines: DataFrame, test_months: int = 1) -> Column:
    """Greatest invoice time minus ``test_months`` calendar months, time of day
    kept; a day past the month's end clamps to its last day.  A scalar subquery,
    so it is computed once and inlined, not joined."""
    latest = lines.agg(F.max("invoice_ts").alias("latest"))
    return scalar(latest, "latest") - F.make_ym_interval(F.lit(0), F.lit(test_months))


def temporal_split(lines: DataFrame, test_months: int = 1, cutoff=None) -> DataFrame:
    """Lines with ``split`` ('train' before the cutoff, 'test' from it on) and ``cutoff``.

    ``cutoff`` may be a literal timestamp, so that a partitioned input is
    pruned, or a column such as :func:`temporal_cutoff` of another frame; by
    default it is derived from ``lines``.
    """
    if cutoff is None:
        cut = temporal_cutoff(lines, test_months)
    elif isinstance(cutoff, Column):
        cut = cutoff
    else:
        cut = F.lit(cutoff)
    return (lines.withColumn("cutoff", cut)
            .withColumn("split", F.when(F.col("invoice_ts") < F.col("cutoff"), "train")
                        .otherwise("test")))


def train_test(split_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    train = split_lines.filter(F.col("split") == "train").drop("split", "cutoff")
    test = split_lines.filter(F.col("split") == "test").drop("split", "cutoff")
    return train, test


# Hash order is cut into this many ranges per customer; only the range holding a
# customer's cut needs a per-row ranking, so a customer with a large share of all
# lines is ranked in pieces of about 1/1024 of its lines.
_HASH_RANGES = 1024


def user_split(lines: DataFrame, test_size: float = 0.2, seed: int = 42,
               min_lines: int = 5, group: str = "customer_id",
               row_key: str = "line_no") -> DataFrame:
    """Per customer with at least ``min_lines`` lines, exactly
    ``ceil(test_size * n)`` lines go to test, chosen by a seeded hash of the
    row key; the same input always gives the same choice.

    The choice is the ``k`` smallest hashes per customer.  Instead of ranking
    all of a customer's lines in one task, lines are first counted per hash
    range, a running sum over those small counts locates the range where the
    cut falls, and only that range is ranked row by row.
    """
    h = F.xxhash64(F.lit(seed), F.col(row_key))
    keyed = lines.withColumn("_h", h).withColumn(
        "_range", (F.shiftright(F.col("_h"), 54) + 512).cast("int"))

    per_range = keyed.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_cnt"))
    by_customer = Window.partitionBy(group)
    ordered = by_customer.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    take = F.when(F.col("_n") >= min_lines, F.ceil(F.lit(test_size) * F.col("_n"))).otherwise(0)
    ranges = (per_range
              .withColumn("_n", F.sum("_cnt").over(by_customer))
              .withColumn("_take", take.cast("long"))
              .withColumn("_end", F.sum("_cnt").over(ordered))
              .withColumn("_start", F.col("_end") - F.col("_cnt"))
              .withColumn("_state", F.when(F.col("_end") <= F.col("_take"), "test")
                          .when(F.col("_start") >= F.col("_take"), "train")
                          .otherwise("cut")))

    joined = keyed.join(ranges.select(group, "_range", "_start", "_take", "_state"),
                        [group, "_range"], "inner")
    settled = joined.filter(F.col("_state") != "cut").withColumn("split", F.col("_state"))
    within = Window.partitionBy(group, "_range").orderBy("_h", row_key)
    cut = (joined.filter(F.col("_state") == "cut")
           .withColumn("_pos", F.col("_start") + F.row_number().over(within))
           .withColumn("split", F.when(F.col("_pos") <= F.col("_take"), "test")
                       .otherwise("train"))
           .drop("_pos"))
    return (settled.unionByName(cut)
            .drop("_h", "_range", "_start", "_take", "_state"))


def split_report(split_lines: DataFrame) -> DataFrame:
    """Lines, customers and date range per side, and customers on both sides."""
    spark = split_lines.sparkSession
    sides = spark.createDataFrame([("train", 0), ("test", 1)], "split string, _order int")
    per_side = split_lines.groupBy("split").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("customer_id").alias("customers"),
        F.to_date(F.min("invoice_ts")).alias("first_day"),
        F.to_date(F.max("invoice_ts")).alias("last_day"),
    )
    both = (split_lines.filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count_distinct("split").alias("_sides"))
            .agg(F.count_if(F.col("_sides") == 2).alias("shared")))
    return (sides.join(per_side, "split", "left")
            .select("split",
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                    F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
                    "first_day", "last_day",
                    scalar(both, "shared").cast("bigint").alias("shared_customers"),
                    "_order")
            .orderBy("_order").drop("_order"))
