"""Queries that score stored suggestion lists against test-month purchases."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import cleaning, evaluation as E, popularity as P
from basketry.plans.common import CLEAN_LINES_SQL, HISTOGRAM_SQL, clean, histories
from basketry.plans.common import train_and_test
from basketry.session import new_work_dir
from basketry.sources import exports, tables

MODELS = ("rules", "factorization", "item2vec")


def _truth(spark, data_dir):
    _, test = train_and_test(spark, data_dir)
    return test.select("customer_id", "item_id").distinct()


def user_metrics_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = tables.recommendation_lists(spark, data_dir, "rules")
    return E.user_metrics_at_k(recs, _truth(spark, data_dir), 10)


# DuckDB text: per-customer precision, recall and F1 of a model's lists at
# several K; the model and K values are filled in with str.format.
_PER_USER_SQL = CLEAN_LINES_SQL + """,
truth AS (SELECT DISTINCT customer_id, item_id FROM test),
sizes AS (SELECT customer_id, count(*) AS n FROM truth GROUP BY customer_id),
ks(k) AS (VALUES {ks}),
lists AS (SELECT * FROM recommendation_lists WHERE model = '{model}'),
per_user AS (
  SELECT ks.k, l.customer_id, count(*) AS listed, count(t.item_id) AS hits
  FROM lists l JOIN ks ON l.rank <= ks.k
  LEFT JOIN truth t ON t.customer_id = l.customer_id AND t.item_id = l.item_id
  GROUP BY ks.k, l.customer_id),
pu AS (
  SELECT k, p.customer_id, hits / listed AS precision, hits / s.n AS recall
  FROM per_user p JOIN sizes s USING (customer_id)),
um AS (
  SELECT k, customer_id, precision, recall,
         CASE WHEN precision + recall > 0
              THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
  FROM pu),
mk AS (
  SELECT ks.k::INTEGER AS k, coalesce(avg(precision), 0.0) AS precision,
         coalesce(avg(recall), 0.0) AS recall, coalesce(avg(f1), 0.0) AS f1,
         count(um.customer_id) AS num_users
  FROM ks LEFT JOIN um USING (k) GROUP BY ks.k)
"""

USER_METRICS_AT_K_SQL = _PER_USER_SQL.format(ks="(10)", model="rules") + \
    "SELECT customer_id, precision, recall, f1 FROM um"


def metrics_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = tables.recommendation_lists(spark, data_dir, "rules")
    return E.metrics_at_k(recs, _truth(spark, data_dir), 10)


METRICS_AT_K_SQL = _PER_USER_SQL.format(ks="(10)", model="rules") + "SELECT * FROM mk"


def metrics_at_multiple_k(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = tables.recommendation_lists(spark, data_dir, "rules")
    return E.metrics_at_multiple_k(recs, _truth(spark, data_dir))


_KS = "(1), (5), (10), (15), (20)"
METRICS_AT_MULTIPLE_K_SQL = _PER_USER_SQL.format(ks=_KS, model="rules") + "SELECT * FROM mk"


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics at each K and catalog coverage, side by side for the three models."""
    return E.compare_models(tables.recommendation_lists(spark, data_dir), _truth(spark, data_dir),
                            tables.products(spark, data_dir), MODELS)


MODEL_COMPARISON_SQL = " UNION ALL ".join(
    "(" + _PER_USER_SQL.format(ks=_KS, model=m) + f"""
SELECT '{m}' AS model, mk.*,
       100.0 * (SELECT count(DISTINCT item_id) FROM lists)
         / nullif((SELECT count(*) FROM products), 0) AS coverage FROM mk)"""
    for m in MODELS)


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether one stored recommender really beats another, on the customers that both serve."""
    return E.paired_comparison(tables.recommendation_lists(spark, data_dir), _truth(spark, data_dir))


PAIRED_MODEL_COMPARISON_SQL = CLEAN_LINES_SQL + f""",
truth AS (SELECT DISTINCT customer_id, item_id FROM test),
sizes AS (SELECT customer_id, count(*) AS n FROM truth GROUP BY customer_id),
ks(k) AS (VALUES {_KS}),
counted AS (
  SELECT l.model, ks.k, l.customer_id, count(*) AS listed, count(t.item_id) AS hits
  FROM recommendation_lists l JOIN ks ON l.rank <= ks.k LEFT JOIN truth t USING (customer_id, item_id) GROUP BY ALL),
scored AS (SELECT model, k, customer_id, 2 * hits / (listed + n) AS f1 FROM counted JOIN sizes USING (customer_id)),
diffs AS (
  SELECT a.model AS model_a, b.model AS model_b, k, round(a.f1 - b.f1, 9) AS diff
  FROM scored a JOIN scored b USING (k, customer_id) WHERE a.model < b.model),
models AS (SELECT DISTINCT model FROM recommendation_lists)
SELECT a.model AS model_a, b.model AS model_b, ks.k::INTEGER AS k, count(diff) AS customers,
       count(*) FILTER (diff > 0) AS wins_a, count(*) FILTER (diff < 0) AS wins_b,
       avg(diff) AS mean_diff, stddev_samp(diff) / sqrt(count(diff)) AS std_error
FROM models a JOIN models b ON a.model < b.model CROSS JOIN ks
LEFT JOIN diffs d ON d.model_a = a.model AND d.model_b = b.model AND d.k = ks.k
GROUP BY ALL
"""


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.catalog_coverage(tables.recommendation_lists(spark, data_dir, "factorization"),
                              tables.products(spark, data_dir))


CATALOG_COVERAGE_SQL = """
SELECT recommended, catalog, 100.0 * recommended / nullif(catalog, 0) AS coverage
FROM (SELECT (SELECT count(DISTINCT item_id) FROM recommendation_lists
              WHERE model = 'factorization') AS recommended,
             (SELECT count(*) FROM products) AS catalog)
"""


def recommendation_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.recommendation_diversity(
        tables.recommendation_lists(spark, data_dir, "item2vec"), 10)


RECOMMENDATION_DIVERSITY_SQL = """
WITH per_item AS (
  SELECT item_id, count(*) AS f FROM recommendation_lists
  WHERE model = 'item2vec' AND rank <= 10 GROUP BY item_id),
ranked AS (SELECT f, row_number() OVER (ORDER BY f, item_id) AS i FROM per_item),
agg AS (SELECT count(*) AS n, sum(f) AS total, sum(i * f) AS isum FROM ranked)
SELECT coalesce(n, 0)::BIGINT AS distinct_items, coalesce(total, 0)::BIGINT AS total_slots,
       coalesce(n / nullif(total, 0), 0.0)::DOUBLE AS diversity,
       coalesce(CASE WHEN n > 0 THEN 2 * isum / (n * total) - (n + 1) / n END, 0.0)::DOUBLE
         AS gini
FROM agg
"""


def most_recommended(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.most_recommended(tables.recommendation_lists(spark, data_dir, "item2vec"), 10, 10)


MOST_RECOMMENDED_SQL = """
WITH slots AS (SELECT * FROM recommendation_lists WHERE model = 'item2vec' AND rank <= 10),
per_item AS (SELECT item_id, count(*) AS times FROM slots GROUP BY item_id)
SELECT (row_number() OVER (ORDER BY times DESC, item_id))::INTEGER AS rank, item_id, times,
       100.0 * times / (SELECT count(DISTINCT customer_id) FROM slots) AS pct_users
FROM per_item ORDER BY times DESC, item_id LIMIT 10
"""


def recommendation_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    _, test = train_and_test(spark, data_dir)
    return E.recommendation_reach(tables.recommendation_lists(spark, data_dir),
                                  test.select("customer_id"))


RECOMMENDATION_REACH_SQL = CLEAN_LINES_SQL + """,
tc AS (SELECT DISTINCT customer_id FROM test),
lens AS (SELECT model, customer_id, count(*) AS len FROM recommendation_lists
         GROUP BY model, customer_id),
per_model AS (SELECT model, count(*) AS with_list, avg(len) AS mean_length FROM lens
              WHERE customer_id IN (SELECT customer_id FROM tc) GROUP BY model),
models AS (SELECT DISTINCT model FROM recommendation_lists)
SELECT m.model, coalesce(with_list, 0)::BIGINT AS with_list,
       ((SELECT count(*) FROM tc) - coalesce(with_list, 0))::BIGINT AS without_list, mean_length
FROM models m LEFT JOIN per_model USING (model)
"""


def recommendation_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.recommendation_distributions(
        tables.recommendation_lists(spark, data_dir, "factorization"), 50, 30)


RECOMMENDATION_DISTRIBUTIONS_SQL = (
    "SELECT * FROM (WITH vals AS (SELECT 'score' AS measure, score AS value "
    "FROM recommendation_lists WHERE model = 'factorization')"
    + HISTOGRAM_SQL.format(bins=50)
    + ") UNION ALL SELECT * FROM (WITH vals AS (SELECT 'length' AS measure, "
    "count(*)::DOUBLE AS value FROM recommendation_lists WHERE model = 'factorization' "
    "GROUP BY customer_id)" + HISTOGRAM_SQL.format(bins=30) + ")")


def sample_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = cleaning.product_catalog(clean(spark, data_dir))
    return E.sample_recommendations(tables.recommendation_lists(spark, data_dir, "rules"),
                                    catalog, 5, 10)


# DuckDB text: the line-derived catalog of item descriptions.
CATALOG_SQL = """,
firsts AS (
  SELECT item_id, description, min(line_no) AS first_line FROM clean
  WHERE description IS NOT NULL GROUP BY item_id, description),
catalog AS (SELECT item_id, arg_max(description, first_line) AS description FROM firsts
            GROUP BY item_id)
"""

SAMPLE_RECOMMENDATIONS_SQL = CLEAN_LINES_SQL + CATALOG_SQL + """,
lists AS (SELECT * FROM recommendation_lists WHERE model = 'rules'),
users AS (SELECT DISTINCT customer_id FROM lists ORDER BY customer_id LIMIT 5)
SELECT l.customer_id, l.rank, l.item_id, l.score,
       coalesce(substring(c.description, 1, 60), 'Unknown Product') AS description
FROM lists l LEFT JOIN catalog c USING (item_id)
WHERE l.rank <= 10 AND l.customer_id IN (SELECT customer_id FROM users)
"""


def export_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics at K = 1, 5, 10, 15, 20 written as CSV and read back."""
    path = os.path.join(new_work_dir(spark, "metrics"), "metrics")
    exports.write_metrics_csv(metrics_at_multiple_k(spark, data_dir), path)
    return exports.read_metrics_csv(spark, path)


EXPORT_METRICS_SQL = METRICS_AT_MULTIPLE_K_SQL.replace(
    "SELECT * FROM mk",
    "SELECT k AS K, precision AS Precision, recall AS Recall, f1 AS F1 FROM mk")


def export_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists of the first 100 customers and the metrics, as two CSV folders."""
    prefix = new_work_dir(spark, "factorization-export")
    recs = tables.recommendation_lists(spark, data_dir, "factorization")
    metrics = E.metrics_at_multiple_k(recs, _truth(spark, data_dir))
    exports.write_metrics_csv(metrics, os.path.join(prefix, "metrics"))
    users = E.first_customers(recs, 100)
    exports.write_lists_csv(recs.join(users, "customer_id", "left_semi"),
                            os.path.join(prefix, "recommendations"))
    return exports.read_lists_csv(spark, os.path.join(prefix, "recommendations"))


EXPORT_RECOMMENDATIONS_SQL = """
WITH lists AS (SELECT * FROM recommendation_lists WHERE model = 'factorization'),
users AS (SELECT DISTINCT customer_id FROM lists ORDER BY customer_id LIMIT 100)
SELECT customer_id AS UserID, rank AS Rank, item_id AS ItemID, score AS Score
FROM lists WHERE customer_id IN (SELECT customer_id FROM users)
"""


def popularity_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test customer, the 20 items with the most train buyers that the
    customer did not buy in train."""
    train, test = train_and_test(spark, data_dir)
    owned = histories(train)
    return P.popularity_recommendations(P.popular_items(owned), owned,
                                        test.select("customer_id"), 20)


# DuckDB text: popularity lists by brute force, every test customer paired
# with every ranked item and owned pairs removed.
_POPULARITY_BODY = """
pop AS (
  SELECT item_id, count(DISTINCT customer_id) AS buyers,
         row_number() OVER (ORDER BY count(DISTINCT customer_id) DESC, item_id) AS pop_rank
  FROM train GROUP BY item_id),
owned AS (SELECT DISTINCT customer_id, item_id FROM train),
test_users AS (SELECT DISTINCT customer_id FROM test),
unowned AS (
  SELECT u.customer_id, p.item_id, p.buyers, p.pop_rank FROM test_users u, pop p
  WHERE NOT EXISTS (SELECT 1 FROM owned o
                    WHERE o.customer_id = u.customer_id AND o.item_id = p.item_id)),
pop_lists AS (
  SELECT customer_id,
         row_number() OVER (PARTITION BY customer_id ORDER BY pop_rank)::INTEGER AS rank,
         item_id, buyers::DOUBLE AS score
  FROM unowned QUALIFY rank <= 20)"""

POPULARITY_RECOMMENDATIONS_SQL = CLEAN_LINES_SQL + "," + _POPULARITY_BODY + \
    "\nSELECT * FROM pop_lists"


def popularity_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics at K = 1, 5, 10, 15, 20 and catalog coverage of the popularity
    lists, in the layout of ``model_comparison`` so the two stack."""
    train, test = train_and_test(spark, data_dir)
    owned = histories(train)
    recs = P.popularity_recommendations(P.popular_items(owned), owned,
                                        test.select("customer_id"), 20)
    truth = test.select("customer_id", "item_id").distinct()
    cov = E.catalog_coverage(recs, tables.products(spark, data_dir)).select("coverage").scalar()
    return (E.metrics_at_multiple_k(recs, truth)
            .select(F.lit("popularity").alias("model"), "*", cov.alias("coverage")))


POPULARITY_BASELINE_SQL = _PER_USER_SQL.format(ks=_KS, model="popularity").replace(
    "lists AS (SELECT * FROM recommendation_lists WHERE model = 'popularity')",
    _POPULARITY_BODY + ",\nlists AS (SELECT * FROM pop_lists)") + """
SELECT 'popularity' AS model, mk.*,
       100.0 * (SELECT count(DISTINCT item_id) FROM lists)
         / nullif((SELECT count(*) FROM products), 0) AS coverage FROM mk"""
