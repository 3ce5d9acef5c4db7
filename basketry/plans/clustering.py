"""Queries that project and cluster the stored item vectors, and export them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import cleaning, clustering as K, evaluation as E
from basketry.plans.common import clean, train_and_test
from basketry.session import new_work_dir
from basketry.sources import exports, tables


def top_item_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.top_item_vectors(tables.item_vectors(spark, data_dir), 500)


TOP_ITEM_VECTORS_SQL = "SELECT * FROM item_vectors ORDER BY freq DESC, item_id LIMIT 500"


def embedding_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.embedding_pca(top_item_vectors(spark, data_dir))


def product_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.kmeans_clusters(top_item_vectors(spark, data_dir), k=10, starts=10, seed=42)


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.cluster_sizes(product_clusters(spark, data_dir))


def product_map(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = cleaning.product_catalog(clean(spark, data_dir))
    return K.product_map(tables.item_vectors(spark, data_dir), catalog, 200, 30)


def cluster_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors = tables.item_vectors(spark, data_dir)
    catalog = cleaning.product_catalog(clean(spark, data_dir))
    return K.cluster_exemplars(product_clusters(spark, data_dir), vectors, catalog, 3)


def export_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One CSV row per item with its vector over numbered columns, read back."""
    vectors = tables.item_vectors(spark, data_dir)
    dims = exports.vector_dims(vectors)
    path = os.path.join(new_work_dir(spark, "embeddings"), "embeddings")
    exports.write_embeddings_csv(vectors, path, dims)
    return exports.read_embeddings_csv(spark, path, dims)


EXPORT_EMBEDDINGS_SQL = "SELECT item_id AS ProductID, " + ", ".join(
    f"vector[{i + 1}]::DOUBLE AS dim_{i}" for i in range(24)) + " FROM item_vectors"


def item2vec_model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the item-vector model, load it back, and report its vocabulary size."""
    path = os.path.join(new_work_dir(spark, "item2vec-model"), "model")
    exports.save_item_vectors(tables.item_vectors(spark, data_dir), path)
    loaded = exports.load_item_vectors(spark, path)
    vocabulary = loaded.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    return loaded.withColumn("vocabulary", vocabulary)


ITEM2VEC_MODEL_ROUND_TRIP_SQL = """
SELECT item_id, freq, vector, count(*) OVER () AS vocabulary FROM item_vectors
"""


def export_item2vec_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model, embeddings, metrics and (when there are suggestions) a sample,
    under one prefix; one row per artifact written, with its row count."""
    prefix = new_work_dir(spark, "item2vec-results")
    vectors = tables.item_vectors(spark, data_dir)
    recs = tables.recommendation_lists(spark, data_dir, "item2vec")
    _, test = train_and_test(spark, data_dir)
    truth = test.select("customer_id", "item_id").distinct()
    return write_item2vec_results(spark, prefix, vectors, recs, truth)


def write_item2vec_results(spark: SparkSession, prefix: str, vectors: DataFrame,
                           recs: DataFrame, truth: DataFrame) -> DataFrame:
    dims = exports.vector_dims(vectors)
    written = []
    exports.save_item_vectors(vectors, os.path.join(prefix, "model"))
    written.append(("model", exports.load_item_vectors(spark, os.path.join(prefix, "model"))))
    exports.write_embeddings_csv(vectors, os.path.join(prefix, "embeddings"), dims)
    written.append(("embeddings",
                    exports.read_embeddings_csv(spark, os.path.join(prefix, "embeddings"), dims)))
    exports.write_metrics_csv(E.metrics_at_multiple_k(recs, truth), os.path.join(prefix, "metrics"))
    written.append(("metrics", exports.read_metrics_csv(spark, os.path.join(prefix, "metrics"))))
    if recs.limit(1).count() > 0:
        sample = recs.join(E.first_customers(recs, 100), "customer_id", "left_semi")
        exports.write_lists_csv(sample, os.path.join(prefix, "sample"))
        written.append(("sample", exports.read_lists_csv(spark, os.path.join(prefix, "sample"))))
    counts = [(name, df.count()) for name, df in written]
    return spark.createDataFrame(counts, "artifact string, rows bigint")


EXPORT_ITEM2VEC_RESULTS_SQL = """
SELECT 'model' AS artifact, count(*) AS rows FROM item_vectors
UNION ALL SELECT 'embeddings', count(*) FROM item_vectors
UNION ALL SELECT 'metrics', 5
UNION ALL SELECT 'sample', count(*) FROM recommendation_lists
  WHERE model = 'item2vec' AND customer_id IN (
    SELECT DISTINCT customer_id FROM recommendation_lists WHERE model = 'item2vec'
    ORDER BY customer_id LIMIT 100)
  HAVING count(*) > 0
"""
