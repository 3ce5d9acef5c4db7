"""Queries over the stored item-vector model: coverage, neighbours, analogies
and neighbour-based suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import cleaning, similarity as V
from basketry.operators.evaluation import described
from basketry.operators.new_items import fold_in_items as fold_in
from basketry.plans.common import CLEAN_LINES_SQL, clean, histories, train_and_test
from basketry.plans.evaluation import CATALOG_SQL
from basketry.sources import tables

SAMPLE_CUSTOMER = 99001


def _top_item(vectors: DataFrame):
    return (vectors.orderBy(F.desc("freq"), "item_id").limit(1).select("item_id").scalar())


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.vocabulary_coverage(tables.products(spark, data_dir),
                                 tables.item_vectors(spark, data_dir))


VOCABULARY_COVERAGE_SQL = """
SELECT p.item_id, p.item_id IN (SELECT item_id FROM item_vectors) AS covered FROM products p
"""


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors = tables.item_vectors(spark, data_dir)
    chosen = spark.range(1).select(_top_item(vectors).alias("item_id"))
    return V.similar_items(vectors, chosen, 10).select("rank", "neighbor_id", "score")


# DuckDB text: cosine of every ordered pair of distinct stored items, with the
# score rounded for ranking.
_PAIRS_BODY = """
pairs AS (
  SELECT a.item_id, b.item_id AS neighbor_id,
         list_dot_product(a.vector::DOUBLE[], b.vector::DOUBLE[])
           / (sqrt(list_dot_product(a.vector::DOUBLE[], a.vector::DOUBLE[]))
              * sqrt(list_dot_product(b.vector::DOUBLE[], b.vector::DOUBLE[]))) AS score
  FROM item_vectors a JOIN item_vectors b ON a.item_id <> b.item_id),
ranked AS (
  SELECT item_id, (row_number() OVER (PARTITION BY item_id
                                      ORDER BY round(score, 9) DESC, neighbor_id))::INTEGER AS rank,
         neighbor_id, score FROM pairs),
chosen AS (SELECT item_id FROM item_vectors ORDER BY freq DESC, item_id LIMIT 1)
"""
PAIRS_SQL = "WITH " + _PAIRS_BODY

SIMILAR_PRODUCTS_SQL = PAIRS_SQL + """
SELECT rank, neighbor_id, score FROM ranked
WHERE item_id = (SELECT item_id FROM chosen) AND rank <= 10
"""


def similar_products_described(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors = tables.item_vectors(spark, data_dir)
    catalog = cleaning.product_catalog(clean(spark, data_dir))
    chosen = spark.range(1).select(_top_item(vectors).alias("item_id"))
    found = V.similar_items(vectors, chosen, 10)
    source = described(chosen, catalog).select(
        "item_id", F.col("description").alias("source_description"))
    with_source = found.join(F.broadcast(source), "item_id")
    return (described(with_source.drop("item_id").withColumnRenamed("neighbor_id", "item_id"),
                      catalog)
            .select("rank", F.col("item_id").alias("neighbor_id"), "score",
                    "source_description", "description"))


SIMILAR_PRODUCTS_DESCRIBED_SQL = CLEAN_LINES_SQL + CATALOG_SQL + "," + _PAIRS_BODY + """
SELECT r.rank, r.neighbor_id, r.score,
       coalesce((SELECT substring(description, 1, 60) FROM catalog
                 WHERE item_id = (SELECT item_id FROM chosen)), 'Unknown Product')
         AS source_description,
       coalesce(substring(c.description, 1, 60), 'Unknown Product') AS description
FROM ranked r LEFT JOIN catalog c ON c.item_id = r.neighbor_id
WHERE r.item_id = (SELECT item_id FROM chosen) AND r.rank <= 10
"""


def batch_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    _, test = train_and_test(spark, data_dir)
    return V.similar_items(tables.item_vectors(spark, data_dir), test.select("item_id"), 5)


def _with_lines(body: str) -> str:
    """The clean-line CTEs followed by more CTEs."""
    return CLEAN_LINES_SQL + "," + body


BATCH_SIMILARITY_SQL = _with_lines(_PAIRS_BODY) + """
SELECT item_id, rank, neighbor_id, score FROM ranked
WHERE item_id IN (SELECT item_id FROM test) AND rank <= 5
"""


def recommend_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = train_and_test(spark, data_dir)
    owned = histories(train.filter(F.col("customer_id") == SAMPLE_CUSTOMER))
    return V.recommend_from_history(tables.item_vectors(spark, data_dir), owned, 50, 10,
                                    "mean").select("rank", "item_id", "score")


# DuckDB text: mean-of-neighbours suggestions for ``owners(customer_id, item_id)``.
_FROM_HISTORY_SQL = """,
cands AS (
  SELECT o.customer_id, r.neighbor_id AS item_id, r.score
  FROM owners o JOIN ranked r ON r.item_id = o.item_id AND r.rank <= 50),
fresh AS (
  SELECT * FROM cands c WHERE NOT EXISTS (
    SELECT 1 FROM owners o WHERE o.customer_id = c.customer_id AND o.item_id = c.item_id)),
scored AS (SELECT customer_id, item_id, avg(score) AS score FROM fresh GROUP BY ALL),
recs AS (
  SELECT customer_id, (row_number() OVER (PARTITION BY customer_id
                                           ORDER BY round(score, 9) DESC, item_id))::INTEGER
           AS rank, item_id, score FROM scored)
"""

RECOMMEND_FROM_HISTORY_SQL = _with_lines(_PAIRS_BODY) + """,
owners AS (SELECT DISTINCT customer_id, item_id FROM train WHERE customer_id = 99001)
""" + _FROM_HISTORY_SQL + "SELECT rank, item_id, score FROM recs WHERE rank <= 10"


def item2vec_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = train_and_test(spark, data_dir)
    owned = histories(train.join(test.select("customer_id").distinct(), "customer_id",
                                 "left_semi"))
    return V.recommend_from_history(tables.item_vectors(spark, data_dir), owned, 50, 10, "mean")


ITEM2VEC_RECOMMENDATIONS_SQL = _with_lines(_PAIRS_BODY) + """,
owners AS (SELECT DISTINCT customer_id, item_id FROM train
           WHERE customer_id IN (SELECT customer_id FROM test))
""" + _FROM_HISTORY_SQL + "SELECT * FROM recs WHERE rank <= 10"


def product_analogies(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors = tables.item_vectors(spark, data_dir)
    top = V.most_frequent_items(vectors, 3)
    pick = [top.filter(F.col("position") == i).select("item_id").scalar() for i in (1, 2, 3)]
    return V.product_analogies(vectors, *pick, k=5)


PRODUCT_ANALOGIES_SQL = """
WITH u AS (
  SELECT item_id, freq, list_transform(vector::DOUBLE[], lambda x:
           x / sqrt(list_dot_product(vector::DOUBLE[], vector::DOUBLE[]))) AS u
  FROM item_vectors),
abc AS (SELECT item_id, u, row_number() OVER (ORDER BY freq DESC, item_id) AS pos
        FROM u ORDER BY freq DESC, item_id LIMIT 3),
inputs AS (
  SELECT max(u) FILTER (WHERE pos = 1) AS ua, max(u) FILTER (WHERE pos = 2) AS ub,
         max(u) FILTER (WHERE pos = 3) AS uc FROM abc),
target AS (
  SELECT list_transform(range(1, len(ua) + 1), lambda i: ub[i] - ua[i] + uc[i]) AS t
  FROM inputs),
scored AS (
  SELECT item_id, list_dot_product(u.u, t) / sqrt(list_dot_product(t, t)) AS score
  FROM u, target WHERE item_id NOT IN (SELECT item_id FROM abc))
SELECT (row_number() OVER (ORDER BY round(score, 9) DESC, item_id))::INTEGER AS rank,
       item_id, score
FROM scored WHERE (SELECT count(*) FROM abc) = 3
ORDER BY round(score, 9) DESC, item_id LIMIT 5
"""


def embedding_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.embedding_quality(tables.item_vectors(spark, data_dir), 10, 5, 42)


def approx_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.approx_similar_items(tables.item_vectors(spark, data_dir), 10)


def fold_in_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors for sold items that the stored vector model does not know, from the items on their invoices."""
    return fold_in(clean(spark, data_dir), tables.item_vectors(spark, data_dir))


FOLD_IN_ITEMS_SQL = CLEAN_LINES_SQL + """,
known AS (
  SELECT item_id, vector::DOUBLE[] AS v, sqrt(list_dot_product(vector::DOUBLE[], vector::DOUBLE[])) AS length
  FROM item_vectors
  WHERE len(list_filter(vector, lambda x: x IS NULL OR NOT isfinite(x))) = 0 AND len(list_filter(vector, lambda x: x <> 0)) > 0),
sold AS (SELECT DISTINCT invoice_id, item_id FROM clean),
old AS (SELECT * FROM sold SEMI JOIN known USING (item_id)),
together AS (
  SELECT n.item_id, o.item_id AS known_id, invoice_id
  FROM (SELECT * FROM sold ANTI JOIN known USING (item_id)) n JOIN old o USING (invoice_id)),
weights AS (
  SELECT t.item_id, t.known_id, count(*) / any_value(s.n) AS weight
  FROM together t JOIN (SELECT item_id, count(*) AS n FROM old GROUP BY item_id) s ON s.item_id = t.known_id GROUP BY ALL),
entries AS (
  SELECT item_id, place, sum(weight * x) AS x FROM (
    SELECT w.item_id, w.weight / k.length AS weight, unnest(k.v) AS x, unnest(range(len(k.v))) AS place
    FROM weights w JOIN known k ON k.item_id = w.known_id) GROUP BY ALL),
summed AS (SELECT item_id, list(x ORDER BY place) AS v, sqrt(sum(x * x)) AS length FROM entries GROUP BY item_id)
SELECT item_id, (SELECT count(DISTINCT invoice_id) FROM together t WHERE t.item_id = s.item_id) AS invoices,
       (SELECT count(*) FROM weights w WHERE w.item_id = s.item_id) AS known_items,
       list_transform(v, lambda x: x / length) AS vector
FROM summed s
"""
