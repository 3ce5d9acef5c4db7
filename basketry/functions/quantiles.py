"""Exact quantiles with linear interpolation, without gathering a column's
values in one task.

Spark's exact ``percentile`` merges a map of every distinct value into one
buffer, which for an id-like column grows with the data.  Here the values are
first counted per distinct value (a distributed aggregate), then each needed
order statistic is found by narrowing a value range: the range is cut into
equal-width buckets, one aggregate counts every bucket, and the bucket holding
the wanted rank becomes the next range.  Each step returns at most
``buckets`` small rows per wanted rank; once a range holds few distinct
values they are read directly.  Buckets preserve value order, and the first
and last value of a range always fall in different buckets, so every step
leaves fewer distinct values and the search ends.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1024
# A range with at most this many distinct values is read directly.
DIRECT_VALUES = 4096


def _order_statistics(freq: DataFrame, targets: dict, buckets: int, direct: int) -> dict:
    """``targets`` maps (group, rank) to the group's (lo, hi); returns (group, rank) -> value.
    ``freq`` has ``_g``, ``_v`` and ``_c`` (rows per distinct value)."""
    state = {key: (lo, hi, 0) for key, (lo, hi) in targets.items()}
    found = {}
    while state:
        keys = list(state)
        inside = _inside(freq, [(i, g, state[(g, r)][0], state[(g, r)][1])
                                for i, (g, r) in enumerate(keys)])
        width = F.col("_hi") - F.col("_lo")
        bucket = F.when(width > 0, F.least(
            F.floor((F.col("_v") - F.col("_lo")) / width * buckets), F.lit(buckets - 1))
        ).otherwise(F.lit(0)).cast("int")
        per_bucket = (inside.groupBy("_t", bucket.alias("_b"))
                      .agg(F.sum("_c").alias("_n"), F.count(F.lit(1)).alias("_d"),
                           F.min("_v").alias("_min"), F.max("_v").alias("_max"))
                      .collect())
        by_target = {}
        for row in per_bucket:
            by_target.setdefault(row["_t"], []).append(row)
        small = []
        for i, key in enumerate(keys):
            lo, hi, below = state.pop(key)
            want = key[1] - below
            for row in sorted(by_target[i], key=lambda r: r["_b"]):
                if want < row["_n"]:
                    if row["_d"] == 1:
                        found[key] = row["_min"]
                    elif row["_d"] <= direct:
                        small.append((key, row["_min"], row["_max"], want))
                    else:
                        state[key] = (row["_min"], row["_max"], key[1] - want)
                    break
                want -= row["_n"]
        if small:
            # one job reads every small range, at most ``direct`` rows each
            listed = _inside(freq, [(i, key[0], lo, hi) for i, (key, lo, hi, _) in enumerate(small)])
            rows = {}
            for row in listed.select("_t", "_v", "_c").collect():
                rows.setdefault(row["_t"], []).append(row)
            for i, (key, _, _, want) in enumerate(small):
                for row in sorted(rows[i], key=lambda r: r["_v"]):
                    if want < row["_c"]:
                        found[key] = row["_v"]
                        break
                    want -= row["_c"]
    return found


def _inside(freq: DataFrame, ranges) -> DataFrame:
    """Rows of ``freq`` inside each numbered range ``(t, group, lo, hi)``, tagged ``_t``."""
    spark = freq.sparkSession
    table = spark.createDataFrame(
        [(t, g, float(lo), float(hi)) for t, g, lo, hi in ranges],
        f"_t int, _tg {freq.schema['_g'].dataType.simpleString()}, _lo double, _hi double")
    return freq.join(F.broadcast(table), (F.col("_g") == F.col("_tg"))
                     & F.col("_v").between(F.col("_lo"), F.col("_hi")))


def exact_order_statistics(values: DataFrame, positions, group: str = "column", value: str = "value",
                           buckets: int = BUCKETS, direct: int = DIRECT_VALUES) -> dict:
    """Per group, its number of non-null values and those at some places in ascending order.

    ``positions`` gives the wanted places, counted from 0, for a number of
    values.  Returns ``{group: (n, {place: value})}`` for the groups that have
    values; it holds one entry per group and place, whatever the input size.
    """
    freq = (values.filter(F.col(value).isNotNull())
            .groupBy(F.col(group).alias("_g"), F.col(value).cast("double").alias("_v"))
            .agg(F.count(F.lit(1)).alias("_c"))
            .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        spans = freq.groupBy("_g").agg(F.sum("_c").alias("n"), F.min("_v").alias("lo"),
                                       F.max("_v").alias("hi")).collect()
        wanted = {row["_g"]: set(positions(int(row["n"]))) for row in spans}
        targets = {(row["_g"], at): (row["lo"], row["hi"]) for row in spans for at in wanted[row["_g"]]}
        found = _order_statistics(freq, targets, buckets, direct) if targets else {}
    finally:
        freq.unpersist()
    return {row["_g"]: (int(row["n"]), {at: found[(row["_g"], at)] for at in wanted[row["_g"]]}) for row in spans}


def exact_quantiles(values: DataFrame, probs, group: str = "column", value: str = "value",
                    buckets: int = BUCKETS, direct: int = DIRECT_VALUES) -> dict:
    """Per group, the quantiles at ``probs`` of the non-null double ``value``,
    each interpolated linearly between the order statistics around position
    ``p * (n - 1)`` counted from 0.  Returns ``{group: [q for p in probs]}``.
    """
    def around(n: int, p: float) -> tuple[int, int]:
        return math.floor(p * (n - 1)), min(math.ceil(p * (n - 1)), n - 1)

    found = exact_order_statistics(values, lambda n: [at for p in probs for at in around(n, p)],
                                   group, value, buckets, direct)
    out = {}
    for g, (n, stats) in found.items():
        out[g] = []
        for p in probs:
            low, high = around(n, p)
            frac = p * (n - 1) - low
            out[g].append(stats[low] if high == low else (1 - frac) * stats[low] + frac * stats[high])
    return out
