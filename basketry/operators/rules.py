"""Frequent itemsets and association rules with multi-item sides.

Itemsets come from Spark's parallel FP-growth.  Rules are derived from the
itemsets directly: every split of an itemset into two non-empty sides is a
candidate rule (FP-growth's own rule generator only emits one-item
consequents).  Measures are computed from integer counts so that they are
exact at the thresholds.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.frames import with_position
from basketry.functions.histogram import equal_width_histogram
from basketry.functions.quantiles import exact_quantiles


def min_count_for(min_support: float, baskets: int) -> int:
    """The least count ``c`` with ``c / baskets >= min_support``."""
    c = max(1, math.ceil(min_support * baskets))
    while c > 1 and (c - 1) / baskets >= min_support:
        c -= 1
    while c / baskets < min_support:
        c += 1
    return c


def frequent_itemsets(basket_table: DataFrame, min_support: float = 0.01,
                      num_partitions: int | None = None) -> DataFrame:
    """Every itemset in at least ``min_support`` of the baskets (compared
    exactly), as ``(items sorted, freq, support)``.

    The baskets are persisted for the count and the mining pass, and the
    itemsets are checkpointed to the shared folder: MLlib's result is backed
    by the mining RDD, and rule derivation reads it several times.
    """
    spark = basket_table.sparkSession
    schema = "items array<string>, freq bigint, support double"
    items = basket_table.select("items").persist(StorageLevel.MEMORY_AND_DISK)
    n = items.count()
    if n == 0:
        items.unpersist()
        return spark.createDataFrame([], schema)
    c = min_count_for(min_support, n)
    # FP-growth keeps counts >= ceil(minSupport * n); (c - 0.5) / n makes that c.
    fp = FPGrowth(itemsCol="items", minSupport=(c - 0.5) / n, minConfidence=1.0)
    if num_partitions:
        fp = fp.setNumPartitions(num_partitions)
    model = fp.fit(items)
    found = model.freqItemsets.select(
        F.sort_array("items").alias("items"), F.col("freq").cast("bigint").alias("freq"),
        (F.col("freq") / F.lit(float(n))).alias("support"))
    # persisted first, so writing the checkpoint does not mine a second time
    found = found.persist(StorageLevel.MEMORY_AND_DISK)
    if spark.sparkContext.getCheckpointDir() is not None:
        saved = found.checkpoint(eager=True)
        found.unpersist()
        found = saved
    else:
        found.count()
    items.unpersist()
    return found


def itemset_sizes(itemsets: DataFrame) -> DataFrame:
    return itemsets.groupBy(F.size("items").cast("int").alias("size")).agg(
        F.count(F.lit(1)).alias("itemsets"))


def association_rules(itemsets: DataFrame, min_lift: float | None = 1.0,
                      max_len: int | None = None) -> DataFrame:
    """All rules from the itemsets with support, confidence, lift, leverage,
    conviction, Zhang's metric, Jaccard, certainty and Kulczynski.

    An itemset of size ``n`` yields ``2^n - 2`` splits, enumerated as bit masks;
    ``max_len`` bounds the itemset size considered.
    """
    big = itemsets.filter(F.size("items") >= 2)
    if max_len:
        big = big.filter(F.size("items") <= max_len)
    # support = freq / baskets, so the basket count is recovered exactly by rounding
    n_baskets = (itemsets.select(F.round(F.col("freq") / F.col("support")).alias("n"))
                 .limit(1).scalar())
    masks = F.sequence(F.lit(1), F.pow(F.lit(2), F.size("items")).cast("int") - 2)
    splits = big.select("items", "freq", F.explode(masks).alias("_mask")).select(
        F.col("freq").alias("_f"),
        F.expr("filter(items, (x, i) -> ((_mask >> i) & 1) = 1)").alias("antecedent"),
        F.expr("filter(items, (x, i) -> ((_mask >> i) & 1) = 0)").alias("consequent"))
    # joined on a 64-bit hash of the sorted side, with array equality as the
    # exact check: cheaper to shuffle and compare than the arrays alone
    lookup = itemsets.select(F.xxhash64("items").alias("_k"), "items", "freq")
    la = lookup.select(F.col("_k").alias("_ka"), F.col("items").alias("_ia"),
                       F.col("freq").alias("_fa"))
    lc = lookup.select(F.col("_k").alias("_kc"), F.col("items").alias("_ic"),
                       F.col("freq").alias("_fc"))
    keyed = splits.withColumns({"_ka": F.xxhash64("antecedent"),
                                "_kc": F.xxhash64("consequent")})
    rules = (keyed.join(la, [keyed["_ka"] == la["_ka"], keyed["antecedent"] == la["_ia"]])
             .join(lc, [keyed["_kc"] == lc["_kc"], keyed["consequent"] == lc["_ic"]]))
    n = n_baskets
    s = F.col("_f") / n
    a = F.col("_fa") / n
    c = F.col("_fc") / n
    conf = F.col("_f") / F.col("_fa")
    lift = (F.col("_f") * n) / (F.col("_fa") * F.col("_fc"))
    out = rules.select(
        "antecedent", "consequent",
        a.alias("antecedent_support"), c.alias("consequent_support"), s.alias("support"),
        conf.alias("confidence"), lift.alias("lift"))
    lev = F.col("support") - F.col("antecedent_support") * F.col("consequent_support")
    zhang_den = F.greatest(
        F.col("support") * (1 - F.col("antecedent_support")),
        F.col("antecedent_support") * (F.col("consequent_support") - F.col("support")))
    out = out.withColumns({
        "leverage": lev,
        "conviction": F.when(F.col("confidence") >= 1.0, F.lit(float("inf")))
        .otherwise((1 - F.col("consequent_support")) / (1 - F.col("confidence"))),
        "zhangs_metric": F.when(zhang_den == 0, F.lit(0.0)).otherwise(lev / zhang_den),
        "jaccard": F.col("support") / (F.col("antecedent_support")
                                       + F.col("consequent_support") - F.col("support")),
        "certainty": F.when(F.col("consequent_support") >= 1.0, F.lit(0.0)).otherwise(
            (F.col("confidence") - F.col("consequent_support"))
            / (1 - F.col("consequent_support"))),
        "kulczynski": (F.col("confidence") + F.col("support") / F.col("consequent_support")) / 2,
    })
    if min_lift is not None:
        out = out.filter(F.col("lift") >= min_lift)
    return out


def side_text(col: str):
    return F.array_join(col, ", ")


def top_rules(rules: DataFrame, n: int = 20) -> DataFrame:
    order = [F.desc("lift"), F.asc("antecedents"), F.asc("consequents")]
    texts = rules.select(side_text("antecedent").alias("antecedents"),
                         side_text("consequent").alias("consequents"),
                         "support", "confidence", "lift")
    top = texts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "*")


def rules_for_product(rules: DataFrame, item, side: str = "antecedents") -> DataFrame:
    """Rules holding ``item`` (a literal or a scalar column) on the chosen side
    (``antecedents``, ``consequents`` or ``both`` for either), strongest lift first."""
    item = item if not isinstance(item, str) else F.lit(item)
    if side == "antecedents":
        cond = F.array_contains("antecedent", item)
    elif side == "consequents":
        cond = F.array_contains("consequent", item)
    elif side == "both":
        cond = F.array_contains("antecedent", item) | F.array_contains("consequent", item)
    else:
        raise ValueError(f"unknown side {side!r}")
    picked = rules.filter(cond).withColumns({"_a": side_text("antecedent"),
                                             "_c": side_text("consequent")})
    return with_position(picked, "rank", F.desc("lift"), F.asc("_a"), F.asc("_c")).select(
        "rank", "antecedent", "consequent", "confidence", "lift")


def most_supported_item(itemsets: DataFrame):
    """The single item with the greatest support (ties: smaller id), as a scalar column."""
    top = (itemsets.filter(F.size("items") == 1)
           .orderBy(F.desc("freq"), F.col("items")[0]).limit(1))
    return top.select(F.col("items")[0]).scalar()


def rule_summary(rules: DataFrame) -> DataFrame:
    return rules.agg(F.count(F.lit(1)).alias("rules"),
                     F.min("confidence").alias("min_confidence"),
                     F.max("confidence").alias("max_confidence"),
                     F.min("lift").alias("min_lift"), F.max("lift").alias("max_lift"))


# Lower support edges of the bands of lift_by_support_band; band 0 lies below
# the first edge and the last band is open above.
SUPPORT_EDGES = (0.01, 0.02, 0.05, 0.1, 0.2)


def lift_by_support_band(rules: DataFrame, edges=SUPPORT_EDGES) -> DataFrame:
    """Per support band: rule count, exact median lift and greatest lift,
    every band present, to see how rules thin out as the threshold rises.

    The median comes from :func:`exact_quantiles`, so a band holding
    millions of rules is not gathered in one task.
    """
    spark = rules.sparkSession
    edges = sorted(float(e) for e in edges)
    band = sum(F.when(F.col("support") >= e, 1).otherwise(0) for e in edges)
    banded = rules.select(band.cast("int").alias("band"), "lift")
    counted = {r["band"]: (r["rules"], r["max_lift"]) for r in banded.groupBy("band").agg(
        F.count(F.lit(1)).alias("rules"), F.max("lift").alias("max_lift")).collect()}
    medians = exact_quantiles(banded, [0.5], group="band", value="lift")
    lows = [0.0] + edges
    highs = edges + [None]
    rows = [(i, lows[i], highs[i], int(counted.get(i, (0, None))[0]),
             medians.get(i, [None])[0], counted.get(i, (0, None))[1])
            for i in range(len(edges) + 1)]
    return spark.createDataFrame(rows, "band int, support_low double, support_high double, "
                                       "rules bigint, median_lift double, max_lift double")


def rule_distributions(rules: DataFrame, bins: int = 50) -> DataFrame:
    values = rules.select(F.inline(F.array(
        F.struct(F.lit("lift").alias("measure"), F.col("lift").alias("value")),
        F.struct(F.lit("confidence").alias("measure"), F.col("confidence").alias("value")))))
    return equal_width_histogram(values, bins)


def recommend_from_rules(rules: DataFrame, histories: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` items per customer from the rules their history fires.

    A rule fires when the customer owns every antecedent item.  Instead of
    testing each rule against each customer, the distinct antecedents are
    exploded into (antecedent, item) rows and joined to the history on the
    item; a customer fires an antecedent when the match count equals its
    size.  Consequent items the customer owns are dropped; each remaining item
    scores the greatest ``lift * confidence`` over the fired rules naming it.
    Rules are first reduced to that greatest weight per antecedent and item, so
    customers are not multiplied by all rules of a popular antecedent.
    """
    weighted = (rules.select("antecedent", F.explode("consequent").alias("item_id"),
                             (F.col("lift") * F.col("confidence")).alias("_w"))
                .groupBy("antecedent", "item_id").agg(F.max("_w").alias("_w")))
    ante = (weighted.select("antecedent").distinct()
            .select("antecedent", F.size("antecedent").alias("_n"),
                    F.explode("antecedent").alias("item_id")))
    owned = histories.select("customer_id", "item_id").distinct()
    relevant = owned.join(ante.select("item_id").distinct(), "item_id", "left_semi")
    fired = (relevant.join(ante, "item_id")
             .groupBy("customer_id", "antecedent", "_n").agg(F.count(F.lit(1)).alias("_m"))
             .filter(F.col("_m") == F.col("_n")).select("customer_id", "antecedent"))
    cands = fired.join(weighted, "antecedent").select("customer_id", "item_id", "_w")
    fresh = cands.join(owned, ["customer_id", "item_id"], "left_anti")
    scored = fresh.groupBy("customer_id", "item_id").agg(F.max("_w").alias("score"))
    return top_k_per_group(scored, "customer_id", k)


def top_k_per_group(scored: DataFrame, group: str, k: int, score: str = "score",
                    item: str = "item_id", rank_by: str | None = None) -> DataFrame:
    """The ``k`` best rows per group by score (or by ``rank_by``), ties by
    smaller item; ``rank`` from 1.  Spark plans the rank filter as a group
    limit applied before the shuffle, so each group ships at most ``k`` rows
    per map task."""
    w = Window.partitionBy(group).orderBy(F.desc(rank_by or score), F.asc(item))
    return (scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select(group, F.col("rank").cast("int").alias("rank"), item, score))
