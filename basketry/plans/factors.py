"""Queries over the stored factor model: ratings, estimates, errors, top-N."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import factorization as M
from basketry.plans.common import CLEAN_LINES_SQL, train_and_test
from basketry.sources import tables


def _ratings(spark, data_dir):
    train, test = train_and_test(spark, data_dir)
    return M.ratings(train), M.ratings(test), train, test


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    tr, te, _, _ = _ratings(spark, data_dir)
    return (tr.select(F.lit("train").alias("split"), "*")
            .unionByName(te.select(F.lit("test").alias("split"), "*")))


RATINGS_SQL = CLEAN_LINES_SQL + """
SELECT split, customer_id, item_id, sum(quantity)::DOUBLE AS rating FROM split GROUP BY ALL
"""

# DuckDB text: train and test ratings and the train scale.
_RATINGS_CTES = CLEAN_LINES_SQL + """,
tr AS (SELECT customer_id, item_id, sum(quantity)::DOUBLE AS rating FROM train GROUP BY ALL),
te AS (SELECT customer_id, item_id, sum(quantity)::DOUBLE AS rating FROM test GROUP BY ALL),
scale AS (SELECT avg(rating) AS mu, min(rating) AS lo, max(rating) AS hi FROM tr)
"""


def rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.rating_stats(_ratings(spark, data_dir)[0])


RATING_STATS_SQL = _RATINGS_CTES + """
SELECT count(*) AS ratings, count(DISTINCT customer_id) AS users,
       count(DISTINCT item_id) AS items, avg(rating) AS mean, min(rating) AS min,
       max(rating) AS max FROM tr
"""


def mf_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    tr, te, _, _ = _ratings(spark, data_dir)
    return M.predict(te, tables.user_factors(spark, data_dir),
                     tables.item_factors(spark, data_dir), M.Scale(tr)).select(
        "customer_id", "item_id", "rating", "estimate")


# DuckDB text: clipped estimates of the test pairs under the stored model.
_PREDICT_CTES = _RATINGS_CTES + """,
pred AS (
  SELECT te.customer_id, te.item_id, te.rating,
         least(greatest((SELECT mu FROM scale) + coalesce(u.bias, 0) + coalesce(i.bias, 0)
                        + coalesce(list_dot_product(u.factors::DOUBLE[], i.factors::DOUBLE[]), 0),
                        (SELECT lo FROM scale)), (SELECT hi FROM scale)) AS estimate
  FROM te LEFT JOIN user_factors u USING (customer_id) LEFT JOIN item_factors i USING (item_id))
"""

MF_PREDICT_SQL = _PREDICT_CTES + "SELECT * FROM pred"


def top_n_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.top_n_predictions(mf_predict(spark, data_dir), 10)


TOP_N_PREDICTIONS_SQL = _PREDICT_CTES + """
SELECT * FROM (
  SELECT customer_id, (row_number() OVER (PARTITION BY customer_id
                                           ORDER BY round(estimate, 9) DESC, item_id))::INTEGER
           AS rank, item_id, estimate AS score FROM pred) WHERE rank <= 10
"""


def rating_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.rating_errors(mf_predict(spark, data_dir))


RATING_ERRORS_SQL = _PREDICT_CTES + """
SELECT count(*) AS pairs, sqrt(avg((estimate - rating) * (estimate - rating))) AS rmse,
       avg(abs(estimate - rating)) AS mae FROM pred
"""


def mf_recommend_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    tr, _, train, test = _ratings(spark, data_dir)
    return M.recommend_unseen(test.select("customer_id"), tables.products(spark, data_dir),
                              train.select("customer_id", "item_id"),
                              tables.user_factors(spark, data_dir),
                              tables.item_factors(spark, data_dir), M.Scale(tr), 10)


MF_RECOMMEND_UNSEEN_SQL = _RATINGS_CTES + """,
tc AS (SELECT DISTINCT customer_id FROM test),
cand AS (
  SELECT tc.customer_id, p.item_id FROM tc, (SELECT DISTINCT item_id FROM products) p
  WHERE NOT EXISTS (SELECT 1 FROM train t WHERE t.customer_id = tc.customer_id
                                            AND t.item_id = p.item_id)),
scored AS (
  SELECT c.customer_id, c.item_id,
         least(greatest((SELECT mu FROM scale) + coalesce(u.bias, 0) + coalesce(i.bias, 0)
                        + coalesce(list_dot_product(u.factors::DOUBLE[], i.factors::DOUBLE[]), 0),
                        (SELECT lo FROM scale)), (SELECT hi FROM scale)) AS score
  FROM cand c LEFT JOIN user_factors u USING (customer_id) LEFT JOIN item_factors i USING (item_id))
SELECT * FROM (
  SELECT customer_id, (row_number() OVER (PARTITION BY customer_id
                                           ORDER BY round(score, 9) DESC, item_id))::INTEGER
           AS rank, item_id, score FROM scored) WHERE rank <= 10
"""


def fold_in_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias and factors for customers that the stored factor model does not know, from their train ratings."""
    tr, _, _, _ = _ratings(spark, data_dir)
    return M.fold_in_customers(tr, tables.user_factors(spark, data_dir), tables.item_factors(spark, data_dir),
                               M.Scale(tr).mu)
