"""Equal-width histograms as a distributed aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def equal_width_histogram(values: DataFrame, bins: int, measure: str = "measure",
                          value: str = "value") -> DataFrame:
    """Counts per equal-width bin, per measure.

    Bin ``b`` (from 0) covers ``[lo + b*w, lo + (b+1)*w)``; the last bin also
    holds the greatest value.  A constant input spans ``lo - 0.5`` to
    ``hi + 0.5``.  Empty bins are kept with count 0.  Only the per-measure
    range (one row per measure) and the per-bin counts are shuffled.
    """
    v = F.col(value).cast("double")
    ranges = (values.filter(F.col(value).isNotNull())
              .groupBy(measure).agg(F.min(v).alias("_lo0"), F.max(v).alias("_hi0"))
              .withColumn("_lo", F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5)
                          .otherwise(F.col("_lo0")))
              .withColumn("_hi", F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5)
                          .otherwise(F.col("_hi0")))
              .select(measure, "_lo", "_hi"))
    # one row per measure: joining it to the values is a broadcast of a bounded table
    binned = (values.filter(F.col(value).isNotNull())
              .join(F.broadcast(ranges), measure)
              .withColumn("bin", F.least(
                  F.floor((v - F.col("_lo")) * F.lit(bins) / (F.col("_hi") - F.col("_lo"))),
                  F.lit(bins - 1)).cast("int"))
              .groupBy(measure, "bin").agg(F.count(F.lit(1)).alias("count")))
    all_bins = ranges.select(measure, "_lo", "_hi",
                             F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    return (all_bins.join(binned, [measure, "bin"], "left")
            .select(F.col(measure).alias("measure"), F.col("bin").cast("int").alias("bin"),
                    (F.col("_lo") + F.col("bin") * width).alias("low"),
                    (F.col("_lo") + (F.col("bin") + 1) * width).alias("high"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))
