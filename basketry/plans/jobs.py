"""End-to-end jobs: preparation, and the rule, factorization and Item2Vec
recommenders with their evaluation.

Each job writes its artifacts below an output folder and continues from the
written tables, so later stages read compact files instead of recomputing the
lineage of earlier ones.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import baskets as B
from basketry.operators import cleaning, clustering as K, evaluation as E
from basketry.operators import factorization as M
from basketry.operators import interactions, item2vec as I, products
from basketry.operators import rules as R
from basketry.operators import similarity as V
from basketry.operators import split as S
from basketry.plans.common import PREPARED_LINES_SQL
from basketry.plans.rules import RULE_SCORES_SQL, RULES_BODY
from basketry.session import new_work_dir
from basketry.sources import exports, tables

KS = (1, 5, 10, 15, 20)


@dataclass
class Prepared:
    full: DataFrame
    train: DataFrame
    test: DataFrame
    train_interactions: DataFrame
    test_interactions: DataFrame
    report: DataFrame


def prepare(spark: SparkSession, lines: DataFrame, out_dir: str, top_n: int | None = 500,
            split_method: str = "temporal", test_months: int = 1) -> Prepared:
    """Clean, add features, keep the ``top_n`` items by summed quantity (all
    with ``None``), split, and write full, train and test lines and the two
    interaction tables under ``out_dir``.  The report table holds the cleaning
    counts and the lines and customers per side."""
    clean = cleaning.with_features(cleaning.clean_lines(lines))
    kept = products.filter_top_products(clean, top_n) if top_n else clean
    if split_method == "temporal":
        split = S.temporal_split(kept, test_months).drop("cutoff")
    elif split_method in ("user", "item_based"):
        split = S.user_split(kept)
    else:
        raise ValueError(f"unknown split {split_method!r}")
    def path(name: str) -> str:
        return os.path.join(out_dir, name)

    split.write.mode("errorifexists").partitionBy("split").parquet(path("lines"))
    written = spark.read.parquet(path("lines"))
    train = written.filter(F.col("split") == "train").drop("split")
    test = written.filter(F.col("split") == "test").drop("split")
    for side, df in (("train", train), ("test", test)):
        interactions.user_item_interactions(df).write.mode("errorifexists").parquet(
            path(f"{side}_interactions"))
    audit = cleaning.cleaning_audit(lines).select(
        F.lit("cleaning").alias("section"), F.col("reason").alias("name"), "rows")
    sides = written.groupBy("split").agg(F.count(F.lit(1)).alias("lines"),
                                         F.count_distinct("customer_id").alias("customers"))
    split_counts = sides.select(F.lit("split").alias("section"),
                                F.concat("split", F.lit("_lines")).alias("name"),
                                F.col("lines").alias("rows")).unionByName(
        sides.select(F.lit("split").alias("section"),
                     F.concat("split", F.lit("_customers")).alias("name"),
                     F.col("customers").alias("rows")))
    audit.unionByName(split_counts).write.mode("errorifexists").parquet(path("report"))
    return Prepared(full=written.drop("split"), train=train, test=test,
                    train_interactions=spark.read.parquet(path("train_interactions")),
                    test_interactions=spark.read.parquet(path("test_interactions")),
                    report=spark.read.parquet(path("report")))


def prepare_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test interactions of the prepared data, stacked."""
    prep = prepare(spark, tables.invoice_lines(spark, data_dir),
                   new_work_dir(spark, "prepared"), 500)
    return (prep.train_interactions.select(F.lit("train").alias("split"), "*")
            .unionByName(prep.test_interactions.select(F.lit("test").alias("split"), "*")))


PREPARE_DATASET_SQL = PREPARED_LINES_SQL + """
SELECT split, customer_id, item_id, sum(quantity)::BIGINT AS quantity,
       sum(quantity * unit_price) AS total_price, count(*) AS num_purchases
FROM split GROUP BY ALL
"""


def _histories_of_test_customers(prep: Prepared) -> DataFrame:
    return (prep.train.join(prep.test.select("customer_id").distinct(), "customer_id",
                            "left_semi")
            .select("customer_id", "item_id").distinct())


def _truth(prep: Prepared) -> DataFrame:
    return prep.test.select("customer_id", "item_id").distinct()


def run_rules_job(spark: SparkSession, prep: Prepared, out_dir: str, top_n: int = 500,
                  min_support: float = 0.01, min_confidence: float = 0.2,
                  min_lift: float = 1.0, n: int = 20) -> DataFrame:
    bask = B.baskets_top_products(prep.train, top_n)
    itemsets = R.frequent_itemsets(bask, min_support)
    itemsets.write.parquet(os.path.join(out_dir, "itemsets"))
    itemsets = spark.read.parquet(os.path.join(out_dir, "itemsets"))
    rules = R.association_rules(itemsets, min_lift=None)
    rules = rules.filter(F.col("confidence") >= min_confidence).filter(F.col("lift") >= min_lift)
    exports.write_rules_csv(rules, os.path.join(out_dir, "rules"))
    recs = R.recommend_from_rules(rules, _histories_of_test_customers(prep), n)
    recs.write.parquet(os.path.join(out_dir, "recommendations"))
    recs = spark.read.parquet(os.path.join(out_dir, "recommendations"))
    exports.write_metrics_csv(E.metrics_at_multiple_k(recs, _truth(prep), KS),
                              os.path.join(out_dir, "metrics"))
    return recs


def rules_recommendation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_work_dir(spark, "rules-job")
    prep = prepare(spark, tables.invoice_lines(spark, data_dir), os.path.join(out, "prepared"))
    return run_rules_job(spark, prep, out)


RULES_RECOMMENDATION_JOB_SQL = PREPARED_LINES_SQL + RULES_BODY + """,
owners AS (SELECT customer_id, list(DISTINCT item_id) AS owned FROM train
           WHERE customer_id IN (SELECT customer_id FROM test) GROUP BY customer_id)
""" + RULE_SCORES_SQL + "SELECT * FROM ranked WHERE rank <= 20"


def run_factorization_job(spark: SparkSession, prep: Prepared, out_dir: str, n: int = 20,
                          rank: int = 50, passes: int = 20, seed: int = 42,
                          candidates: str = "unseen") -> DataFrame:
    """Fit the factor model on train quantities and suggest ``n`` items per test
    customer with train history.

    ``candidates='unseen'`` ranks every train item the customer has not
    bought.  ``'test_pairs'`` ranks only the customer's own test pairs, as a
    held-out rating evaluation does; every listed item is then a hit, so its
    precision is 1 by construction.
    """
    if candidates not in ("unseen", "test_pairs"):
        raise ValueError(f"unknown candidates {candidates!r}")
    train_r = M.ratings(prep.train)
    factor_reg, bias_reg, level = M.choose_regularization(prep.train)
    users, items = M.train_factors(train_r, rank, passes, factor_reg, bias_reg, seed)
    users = users.withColumn("bias", F.col("bias") + level)  # for the months to come, not the span that train sums up
    users.write.parquet(os.path.join(out_dir, "user_factors"))
    items.write.parquet(os.path.join(out_dir, "item_factors"))
    users = spark.read.parquet(os.path.join(out_dir, "user_factors"))
    items = spark.read.parquet(os.path.join(out_dir, "item_factors"))
    served = prep.test.select("customer_id").distinct().join(
        prep.train.select("customer_id").distinct(), "customer_id", "left_semi")
    if candidates == "unseen":
        recs = M.recommend_unseen(served, prep.train.select("item_id"),
                                  prep.train.select("customer_id", "item_id"), users, items,
                                  M.Scale(train_r), n)
    else:
        pairs = M.ratings(prep.test).join(served, "customer_id", "left_semi")
        recs = M.top_n_predictions(M.predict(pairs, users, items, M.Scale(train_r)), n)
    recs.write.parquet(os.path.join(out_dir, "recommendations"))
    recs = spark.read.parquet(os.path.join(out_dir, "recommendations"))
    exports.write_metrics_csv(E.metrics_at_multiple_k(recs, _truth(prep), KS),
                              os.path.join(out_dir, "metrics"))
    catalog = prep.full.select("item_id").distinct()
    E.catalog_coverage(recs, catalog).write.parquet(os.path.join(out_dir, "coverage"))
    return recs


def factorization_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_work_dir(spark, "factorization-job")
    prep = prepare(spark, tables.invoice_lines(spark, data_dir), os.path.join(out, "prepared"),
                   top_n=None)
    return run_factorization_job(spark, prep, out)


def run_item2vec_job(spark: SparkSession, prep: Prepared, out_dir: str, n: int = 20,
                     vector_size: int = 100, window: int = 5, min_count: int = 5,
                     epochs: int = 10, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Train item vectors and suggest ``n`` items per test customer from their
    neighbours; also writes the vectors, their coverage of the catalog, described
    neighbours of the three most frequent items, maps and metrics."""
    seqs = I.item_sequences(prep.train)
    vectors = I.train_item2vec(seqs, vector_size, window, min_count, epochs, seed)
    exports.save_item_vectors(vectors, os.path.join(out_dir, "item_vectors"))
    vectors = exports.load_item_vectors(spark, os.path.join(out_dir, "item_vectors"))
    catalog = prep.full.select("item_id").distinct()
    V.vocabulary_coverage(catalog, vectors).write.parquet(os.path.join(out_dir, "coverage"))
    top3 = V.most_frequent_items(vectors, 3).select("item_id")
    descriptions = cleaning.product_catalog(prep.full)
    found = V.similar_items(vectors, top3, 10).withColumnsRenamed({"item_id": "source", "neighbor_id": "item_id"})
    (E.described(found, descriptions)
     .select(F.col("source").alias("item_id"), "rank", F.col("item_id").alias("neighbor_id"), "score", "description")
     .write.parquet(os.path.join(out_dir, "neighbours")))
    K.embedding_pca(K.top_item_vectors(vectors, 500)).write.parquet(os.path.join(out_dir, "item_map"))
    K.product_map(vectors, descriptions, 200, 30).write.parquet(os.path.join(out_dir, "product_map"))
    recs = V.recommend_from_history(vectors, _histories_of_test_customers(prep), 50, n, "mean")
    recs.write.parquet(os.path.join(out_dir, "recommendations"))
    recs = spark.read.parquet(os.path.join(out_dir, "recommendations"))
    exports.write_metrics_csv(E.metrics_at_multiple_k(recs, _truth(prep), KS),
                              os.path.join(out_dir, "metrics"))
    return recs, vectors


def item2vec_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_work_dir(spark, "item2vec-job")
    prep = prepare(spark, tables.invoice_lines(spark, data_dir), os.path.join(out, "prepared"))
    return run_item2vec_job(spark, prep, out)[0]


def item2vec_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Item2Vec job plus embedding quality, eight clusters with exemplars
    and diversity of the top ten; returns one row per headline figure."""
    out = new_work_dir(spark, "item2vec-analysis")
    lines = tables.invoice_lines(spark, data_dir)
    prep = prepare(spark, lines, os.path.join(out, "prepared"))
    recs, vectors = run_item2vec_job(spark, prep, out)
    quality = V.embedding_quality(vectors, 10, 5, 42)
    quality.write.parquet(os.path.join(out, "quality"))
    top = K.top_item_vectors(vectors, 500)
    clusters = K.kmeans_clusters(top, k=8, starts=10, seed=42)
    clusters.write.parquet(os.path.join(out, "clusters"))
    clusters = spark.read.parquet(os.path.join(out, "clusters"))
    catalog = cleaning.product_catalog(prep.full)
    K.cluster_exemplars(clusters, vectors, catalog, 3).write.parquet(
        os.path.join(out, "exemplars"))
    diversity = E.recommendation_diversity(recs, 10)
    diversity.write.parquet(os.path.join(out, "diversity"))
    metrics = E.metrics_at_multiple_k(recs, _truth(prep), [10])
    figures = [
        ("vocabulary", vectors.agg(F.count(F.lit(1)).cast("double"))),
        ("mean_neighbour_cosine",
         spark.read.parquet(os.path.join(out, "quality")).filter(F.col("item_id").isNull())
         .select("mean_score")),
        ("clusters", clusters.agg(F.count_distinct("cluster").cast("double"))),
        ("customers_served", recs.agg(F.count_distinct("customer_id").cast("double"))),
        ("precision_at_10", metrics.select("precision")),
        ("recall_at_10", metrics.select("recall")),
        ("diversity_at_10", spark.read.parquet(os.path.join(out, "diversity"))
         .select("diversity")),
        ("gini_at_10", spark.read.parquet(os.path.join(out, "diversity")).select("gini")),
    ]
    return spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("figure"), df.scalar().cast("double").alias("value"))
        for name, df in figures])))
