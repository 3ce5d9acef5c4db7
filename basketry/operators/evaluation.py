"""Ranking metrics and descriptive statistics of suggestion lists.

Lists are ``(customer_id, rank, item_id, score)``; ground truth is distinct
``(customer_id, item_id)``.  Precision divides hits by the number of items
listed within the first K (a list may be shorter than K), recall by the
number of distinct true items.  Means are taken over customers that have
both a list and true items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.frames import materialize, scalar
from basketry.functions.histogram import equal_width_histogram

DEFAULT_KS = (1, 5, 10, 15, 20)


def _per_user_at_ks(recs: DataFrame, truth: DataFrame, ks, by: tuple[str, ...] = ()) -> DataFrame:
    """Each customer's metrics at every K, for every value of the ``by`` columns of the lists."""
    ks = sorted(int(k) for k in ks)
    truth = truth.select("customer_id", "item_id").distinct()
    sizes = truth.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n_truth"))
    listed = (recs.filter(F.col("rank") <= ks[-1])
              .select(*by, "customer_id", "rank", "item_id")
              .join(truth.withColumn("_hit", F.lit(1)), ["customer_id", "item_id"], "left"))
    # each listed item counts towards every K at or above its rank; a generator,
    # not a join against the K values
    at_k = listed.select(*by, "customer_id", F.coalesce("_hit", F.lit(0)).alias("_hit"),
                         F.explode(F.filter(F.array(*[F.lit(k) for k in ks]),
                                            lambda k: k >= F.col("rank"))).alias("k"))
    per_user = (at_k.groupBy(*by, "k", "customer_id")
                .agg(F.count(F.lit(1)).alias("_listed"), F.sum("_hit").alias("_hits"))
                .join(sizes, "customer_id", "inner"))
    p = F.col("_hits") / F.col("_listed")
    r = F.col("_hits") / F.col("_n_truth")
    return per_user.select(
        *by, F.col("k").cast("int").alias("k"), "customer_id", p.alias("precision"),
        r.alias("recall"),
        F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0)).alias("f1"))


def user_metrics_at_k(recs: DataFrame, truth: DataFrame, k: int = 10) -> DataFrame:
    return _per_user_at_ks(recs, truth, [k]).drop("k")


def _means(per_user: DataFrame, wanted: DataFrame) -> DataFrame:
    """Mean precision, recall and F1 for every row of ``wanted`` (zeros without users)."""
    keys = wanted.columns
    means = per_user.groupBy(*keys).agg(
        F.avg("precision").alias("precision"), F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"), F.count(F.lit(1)).alias("num_users"))
    return wanted.join(means, keys, "left").select(
        *keys, *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("precision", "recall", "f1")],
        F.coalesce("num_users", F.lit(0)).cast("bigint").alias("num_users"))


def metrics_at_multiple_k(recs: DataFrame, truth: DataFrame, ks=DEFAULT_KS) -> DataFrame:
    """Mean precision, recall and F1 per K, every K present (zeros without users)."""
    return _means(_per_user_at_ks(recs, truth, ks),
                  recs.sparkSession.createDataFrame([(int(k),) for k in ks], "k int"))


def compare_models(lists: DataFrame, truth: DataFrame, catalog: DataFrame, models, ks=DEFAULT_KS) -> DataFrame:
    """Mean metrics at every K and catalog coverage of each named model, from one pass over all lists."""
    lists = lists.filter(F.col("model").isin(*models))
    wanted = lists.sparkSession.createDataFrame([(m, int(k)) for m in models for k in ks], "model string, k int")
    reached = lists.groupBy("model").agg(F.count_distinct("item_id").alias("_recommended"))
    size = scalar(catalog.agg(F.count(F.lit(1)).cast("double").alias("n")), "n")
    coverage = F.try_divide(100.0 * F.coalesce("_recommended", F.lit(0)), size)
    return (_means(_per_user_at_ks(lists, truth, ks, ("model",)), wanted).join(reached, "model", "left")
            .withColumn("coverage", coverage).drop("_recommended"))


def paired_comparison(lists: DataFrame, truth: DataFrame, ks=DEFAULT_KS) -> DataFrame:
    """How the F1 of every two models differs on customers that both serve, for every K.

    Pairs name the smaller model first.  ``mean_diff`` is above 0 where that one is
    better, and ``std_error`` its standard error; they are null without enough customers.
    """
    f1 = materialize(_per_user_at_ks(lists, truth, ks, ("model",)).select("model", "k", "customer_id", "f1"))
    both = (f1.select(F.col("model").alias("model_a"), "k", "customer_id", F.col("f1").alias("a"))
            .join(f1.select(F.col("model").alias("model_b"), "k", "customer_id", F.col("f1").alias("b")), ["k", "customer_id"])
            .filter("model_a < model_b").withColumn("diff", F.round(F.col("a") - F.col("b"), 9)))
    found = both.groupBy("model_a", "model_b", "k").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("diff") > 0).alias("wins_a"),
        F.count_if(F.col("diff") < 0).alias("wins_b"), F.avg("diff").alias("mean_diff"),
        F.when(F.count(F.lit(1)) > 1, F.stddev_samp("diff") / F.sqrt(F.count(F.lit(1)))).alias("std_error"))
    models = lists.agg(F.collect_set("model").alias("models"))
    pairs = (models.select("models", F.explode("models").alias("model_a"))
             .select("model_a", F.explode(F.filter("models", lambda m: m > F.col("model_a"))).alias("model_b"))
             .select("*", F.explode(F.array(*[F.lit(int(k)) for k in ks])).alias("k")))
    return pairs.join(found, ["model_a", "model_b", "k"], "left").fillna(0, ["customers", "wins_a", "wins_b"])


def metrics_at_k(recs: DataFrame, truth: DataFrame, k: int = 10) -> DataFrame:
    return metrics_at_multiple_k(recs, truth, [k])


def catalog_coverage(recs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Percent of catalog size reached by the distinct recommended items
    (not intersected with the catalog, so it may exceed 100)."""
    rec = recs.agg(F.count_distinct("item_id").alias("recommended"))
    cat = catalog.agg(F.count(F.lit(1)).alias("catalog"))
    return rec.select("recommended", scalar(cat, "catalog").alias("catalog")).withColumn(
        "coverage", F.try_divide(100.0 * F.col("recommended"), F.col("catalog").cast("double")))


def recommendation_diversity(recs: DataFrame, top_k: int = 10) -> DataFrame:
    """Distinct share and Gini concentration of the first ``top_k`` slots.

    The Gini sum needs each item's position in ascending count order.  Items
    with equal counts occupy a contiguous range of positions, so it is enough
    to group items by count and run a cumulative sum over the distinct counts,
    a table far smaller than the items.
    """
    slots = recs.filter(F.col("rank") <= top_k)
    per_item = slots.groupBy("item_id").agg(F.count(F.lit(1)).alias("f"))
    per_count = per_item.groupBy("f").agg(F.count(F.lit(1)).alias("m"))
    before = F.coalesce(F.sum("m").over(
        Window.orderBy("f").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranged = per_count.withColumn("r0", before)
    # sum of positions r0+1 .. r0+m, times the shared count f
    weighted = ranged.agg(
        F.sum(F.col("f") * (F.col("m") * F.col("r0") + F.col("m") * (F.col("m") + 1) / 2))
        .alias("isum"), F.sum("m").alias("n"), F.sum(F.col("f") * F.col("m")).alias("total"))
    n = F.col("n").cast("double")
    gini = 2 * F.col("isum") / (n * F.col("total")) - (n + 1) / n
    return weighted.select(
        F.coalesce("n", F.lit(0)).cast("bigint").alias("distinct_items"),
        F.coalesce("total", F.lit(0)).cast("bigint").alias("total_slots"),
        F.coalesce(F.try_divide(n, F.col("total").cast("double")), F.lit(0.0)).alias("diversity"),
        F.coalesce(F.when(F.col("n") > 0, gini), F.lit(0.0)).alias("gini"))


def most_recommended(recs: DataFrame, top_k: int = 10, n: int = 10) -> DataFrame:
    slots = recs.filter(F.col("rank") <= top_k)
    users = slots.agg(F.count_distinct("customer_id").alias("users"))
    per_item = slots.groupBy("item_id").agg(F.count(F.lit(1)).alias("times"))
    top = per_item.orderBy(F.desc("times"), "item_id").limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("times"), "item_id")).alias("rank"),
        "item_id", "times",
        (100.0 * F.col("times") / scalar(users, "users")).alias("pct_users"))


def recommendation_reach(lists: DataFrame, test_customers: DataFrame) -> DataFrame:
    """Per model: test customers with and without a list, and mean list length."""
    tc = test_customers.select("customer_id").distinct()
    total = tc.agg(F.count(F.lit(1)).alias("n"))
    lengths = (lists.groupBy("model", "customer_id").agg(F.count(F.lit(1)).alias("len"))
               .join(tc, "customer_id", "left_semi"))
    per_model = lengths.groupBy("model").agg(F.count(F.lit(1)).alias("with_list"),
                                            F.avg("len").alias("mean_length"))
    models = lists.select("model").distinct()
    return models.join(per_model, "model", "left").select(
        "model", F.coalesce("with_list", F.lit(0)).cast("bigint").alias("with_list"),
        (scalar(total, "n") - F.coalesce("with_list", F.lit(0))).cast("bigint")
        .alias("without_list"),
        "mean_length")


def recommendation_distributions(recs: DataFrame, score_bins: int = 50,
                                 length_bins: int = 30) -> DataFrame:
    scores = recs.select(F.lit("score").alias("measure"), F.col("score").alias("value"))
    lengths = recs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("length").alias("measure"), "value")
    return equal_width_histogram(scores, score_bins).unionByName(
        equal_width_histogram(lengths, length_bins))


def first_customers(recs: DataFrame, n: int) -> DataFrame:
    """The ``n`` smallest customer ids with a list (a bounded table)."""
    return recs.select("customer_id").distinct().orderBy("customer_id").limit(n)


def described(recs: DataFrame, catalog: DataFrame, width: int = 60,
              unknown: str = "Unknown Product") -> DataFrame:
    return recs.join(catalog, "item_id", "left").withColumn(
        "description", F.coalesce(F.substring("description", 1, width), F.lit(unknown)))


def sample_recommendations(recs: DataFrame, catalog: DataFrame, n_users: int = 5,
                           top: int = 10) -> DataFrame:
    users = first_customers(recs, n_users)
    picked = recs.filter(F.col("rank") <= top).join(F.broadcast(users), "customer_id", "left_semi")
    return described(picked, catalog).select("customer_id", "rank", "item_id", "score",
                                             "description")
