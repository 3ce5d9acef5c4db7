"""Queries of market-basket analysis: baskets, itemsets, rules and rule-based
suggestions, over train lines of the one-month temporal split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import baskets as B
from basketry.operators import rules as R
from basketry.plans.common import CLEAN_LINES_SQL, HISTOGRAM_SQL, clean, histories, train_and_test

MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.2
MIN_LIFT = 1.0
TOP_N_PRODUCTS = 500
# The wholesale account whose history is scored by the single-basket queries.
SAMPLE_CUSTOMER = 99001


def _train_baskets(spark, data_dir):
    train, test = train_and_test(spark, data_dir)
    return train, test, B.baskets_top_products(train, TOP_N_PRODUCTS)


def _rules(spark, data_dir):
    train, test, bask = _train_baskets(spark, data_dir)
    itemsets = R.frequent_itemsets(bask, MIN_SUPPORT)
    return train, test, itemsets, R.association_rules(itemsets, min_lift=MIN_LIFT)


def baskets_min_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.baskets_min_count(clean(spark, data_dir), 10)


BASKETS_MIN_COUNT_SQL = CLEAN_LINES_SQL + """,
frequent AS (SELECT item_id FROM clean GROUP BY item_id HAVING count(*) >= 10),
pairs AS (
  SELECT invoice_id, item_id FROM clean WHERE item_id IN (SELECT item_id FROM frequent)
  GROUP BY invoice_id, item_id HAVING sum(quantity) > 0)
SELECT invoice_id, list_sort(list(item_id)) AS items FROM pairs GROUP BY invoice_id
"""


def baskets_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _train_baskets(spark, data_dir)[2]


# DuckDB text: train baskets over the 500 items on the most train lines.
_TRAIN_BASKETS_BODY = """,
top_lines AS (
  SELECT item_id FROM train GROUP BY item_id ORDER BY count(*) DESC, item_id LIMIT 500),
basket_pairs AS (
  SELECT invoice_id, item_id FROM train WHERE item_id IN (SELECT item_id FROM top_lines)
  GROUP BY invoice_id, item_id HAVING sum(quantity) > 0),
baskets AS (SELECT invoice_id, list_sort(list(item_id)) AS items FROM basket_pairs
            GROUP BY invoice_id)
"""
TRAIN_BASKETS_SQL = CLEAN_LINES_SQL + _TRAIN_BASKETS_BODY

BASKETS_TOP_PRODUCTS_SQL = TRAIN_BASKETS_SQL + "SELECT * FROM baskets"


def basket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _, bask = _train_baskets(spark, data_dir)
    return B.basket_stats(train, bask)


BASKET_STATS_SQL = TRAIN_BASKETS_SQL + """
SELECT (SELECT count(DISTINCT item_id) FROM train) AS items_before,
       (SELECT count(DISTINCT invoice_id) FROM train) AS invoices_before,
       (SELECT count(DISTINCT item_id) FROM basket_pairs) AS items_after,
       (SELECT count(*) FROM baskets) AS invoices_after,
       1 - (SELECT sum(len(items)) FROM baskets)::DOUBLE
         / nullif((SELECT count(*) FROM baskets)::DOUBLE
                  * (SELECT count(DISTINCT item_id) FROM basket_pairs)::DOUBLE, 0) AS zero_share
"""

# DuckDB text: level-wise frequent itemsets at 1% support.  Each level keeps
# (itemset, invoice) rows of frequent itemsets and extends them by a larger
# item of the same invoice; a window count prunes infrequent candidates.
_ITEMSETS_BODY = """,
min_count AS (SELECT ((count(*) + 99) // 100)::BIGINT AS c, count(*)::DOUBLE AS n FROM baskets),
tid AS MATERIALIZED (
  WITH RECURSIVE tid(items, invoice_id) AS (
    SELECT [item_id], invoice_id FROM (
      SELECT item_id, invoice_id, count(*) OVER (PARTITION BY item_id) AS k FROM basket_pairs)
    WHERE k >= (SELECT c FROM min_count)
    UNION ALL
    SELECT cand, invoice_id FROM (
      SELECT list_append(t.items, p.item_id) AS cand, t.invoice_id,
             count(*) OVER (PARTITION BY list_append(t.items, p.item_id)) AS k
      FROM tid t JOIN basket_pairs p
        ON p.invoice_id = t.invoice_id AND p.item_id > t.items[-1])
    WHERE k >= (SELECT c FROM min_count))
  SELECT * FROM tid),
itemsets AS (
  SELECT items, count(*)::BIGINT AS freq, count(*) / (SELECT n FROM min_count) AS support
  FROM tid GROUP BY items)
"""
ITEMSETS_SQL = TRAIN_BASKETS_SQL + _ITEMSETS_BODY


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, bask = _train_baskets(spark, data_dir)
    return R.frequent_itemsets(bask, MIN_SUPPORT)


FREQUENT_ITEMSETS_SQL = ITEMSETS_SQL + "SELECT * FROM itemsets"


def itemset_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.itemset_sizes(frequent_itemsets(spark, data_dir))


ITEMSET_SIZES_SQL = ITEMSETS_SQL + """
SELECT len(items)::INTEGER AS size, count(*) AS itemsets FROM itemsets GROUP BY 1
"""

# DuckDB text: every split of every itemset of size >= 2, with its measures,
# kept at lift >= 1.
RULES_BODY = _TRAIN_BASKETS_BODY + _ITEMSETS_BODY + """,
splits AS (
  SELECT items, freq, mask,
         list_filter(items, lambda x, i: ((mask >> (i - 1)) & 1) = 1) AS antecedent,
         list_filter(items, lambda x, i: ((mask >> (i - 1)) & 1) = 0) AS consequent
  FROM itemsets, LATERAL (SELECT unnest(range(1, (1 << len(items)) - 1)) AS mask)
  WHERE len(items) >= 2),
base AS (
  SELECT s.antecedent, s.consequent, s.freq AS f, a.freq AS fa, c.freq AS fc,
         (SELECT n FROM min_count) AS n
  FROM splits s JOIN itemsets a ON a.items = s.antecedent
                JOIN itemsets c ON c.items = s.consequent),
m AS (
  SELECT antecedent, consequent, fa / n AS antecedent_support, fc / n AS consequent_support,
         f / n AS support, f / fa AS confidence, (f * n) / (fa * fc) AS lift
  FROM base),
rules AS (
  SELECT *, support - antecedent_support * consequent_support AS leverage,
         CASE WHEN confidence >= 1 THEN 'Infinity'::DOUBLE
              ELSE (1 - consequent_support) / (1 - confidence) END AS conviction,
         CASE WHEN greatest(support * (1 - antecedent_support),
                            antecedent_support * (consequent_support - support)) = 0 THEN 0.0
              ELSE (support - antecedent_support * consequent_support)
                   / greatest(support * (1 - antecedent_support),
                              antecedent_support * (consequent_support - support)) END
           AS zhangs_metric,
         support / (antecedent_support + consequent_support - support) AS jaccard,
         CASE WHEN consequent_support >= 1 THEN 0.0
              ELSE (confidence - consequent_support) / (1 - consequent_support) END AS certainty,
         (confidence + support / consequent_support) / 2 AS kulczynski
  FROM m WHERE lift >= 1.0)
"""
RULES_SQL = CLEAN_LINES_SQL + RULES_BODY


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rules(spark, data_dir)[3]


ASSOCIATION_RULES_SQL = RULES_SQL + "SELECT * FROM rules"


def top_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_rules(association_rules(spark, data_dir), 20)


TOP_RULES_SQL = RULES_SQL + """
SELECT (row_number() OVER (ORDER BY lift DESC, antecedents, consequents))::INTEGER AS rank, *
FROM (SELECT array_to_string(antecedent, ', ') AS antecedents,
             array_to_string(consequent, ', ') AS consequents, support, confidence, lift
      FROM rules ORDER BY lift DESC, antecedents, consequents LIMIT 20)
"""


def rules_for_product(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, itemsets, rules = _rules(spark, data_dir)
    return R.rules_for_product(rules, R.most_supported_item(itemsets), "antecedents")


RULES_FOR_PRODUCT_SQL = RULES_SQL + """,
chosen AS (SELECT items[1] AS item FROM itemsets WHERE len(items) = 1
           ORDER BY freq DESC, items[1] LIMIT 1)
SELECT (row_number() OVER (ORDER BY lift DESC, array_to_string(antecedent, ', '),
                                    array_to_string(consequent, ', ')))::INTEGER AS rank,
       antecedent, consequent, confidence, lift
FROM rules WHERE list_contains(antecedent, (SELECT item FROM chosen))
"""


def rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rule_summary(association_rules(spark, data_dir))


RULE_SUMMARY_SQL = RULES_SQL + """
SELECT count(*) AS rules, min(confidence) AS min_confidence, max(confidence) AS max_confidence,
       min(lift) AS min_lift, max(lift) AS max_lift FROM rules
"""


def lift_by_support_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.lift_by_support_band(association_rules(spark, data_dir))


LIFT_BY_SUPPORT_BAND_SQL = RULES_SQL + """,
bands(band, support_low, support_high) AS (
  VALUES (0, 0.0::DOUBLE, 0.01::DOUBLE), (1, 0.01, 0.02), (2, 0.02, 0.05), (3, 0.05, 0.1),
         (4, 0.1, 0.2), (5, 0.2, NULL)),
banded AS (
  SELECT ((support >= 0.01::DOUBLE)::INTEGER + (support >= 0.02::DOUBLE)::INTEGER
          + (support >= 0.05::DOUBLE)::INTEGER + (support >= 0.1::DOUBLE)::INTEGER
          + (support >= 0.2::DOUBLE)::INTEGER) AS band, lift FROM rules),
per_band AS (SELECT band, count(*) AS n, median(lift) AS median_lift, max(lift) AS max_lift
             FROM banded GROUP BY band)
SELECT bands.band::INTEGER AS band, support_low, support_high,
       coalesce(n, 0)::BIGINT AS rules, median_lift, max_lift
FROM bands LEFT JOIN per_band USING (band)
"""


def rule_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rule_distributions(association_rules(spark, data_dir), 50)


RULE_DISTRIBUTIONS_SQL = RULES_SQL + """,
vals AS (SELECT 'lift' AS measure, lift AS value FROM rules
         UNION ALL SELECT 'confidence', confidence FROM rules)
""" + HISTOGRAM_SQL.format(bins=50)


def recommend_for_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggestions for the sample customer's whole train history."""
    train, _, _, rules = _rules(spark, data_dir)
    owned = histories(train.filter(F.col("customer_id") == SAMPLE_CUSTOMER))
    recs = R.recommend_from_rules(rules.filter(F.col("confidence") >= MIN_CONFIDENCE), owned, 10)
    return recs.select("rank", "item_id", "score")


# DuckDB text: rule scores per customer of ``owners(customer_id, owned)``.
RULE_SCORES_SQL = """,
strong AS (SELECT antecedent, consequent, lift * confidence AS w FROM rules
           WHERE confidence >= 0.2),
fired AS (
  SELECT o.customer_id, o.owned, s.consequent, s.w FROM owners o JOIN strong s
    ON list_has_all(o.owned, s.antecedent)),
cands AS (SELECT customer_id, unnest(consequent) AS item_id, w, owned FROM fired),
scored AS (
  SELECT customer_id, item_id, max(w) AS score FROM cands
  WHERE NOT list_contains(owned, item_id) GROUP BY customer_id, item_id),
ranked AS (
  SELECT customer_id, (row_number() OVER (PARTITION BY customer_id
                                           ORDER BY score DESC, item_id))::INTEGER AS rank,
         item_id, score FROM scored)
"""

RECOMMEND_FOR_BASKET_SQL = RULES_SQL + """,
owners AS (SELECT customer_id, list(DISTINCT item_id) AS owned FROM train
           WHERE customer_id = 99001 GROUP BY customer_id)
""" + RULE_SCORES_SQL + "SELECT rank, item_id, score FROM ranked WHERE rank <= 10"


def rule_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten rule-based suggestions for every test customer with a train history."""
    train, test, _, rules = _rules(spark, data_dir)
    owned = histories(train.join(test.select("customer_id").distinct(), "customer_id",
                                 "left_semi"))
    return R.recommend_from_rules(rules.filter(F.col("confidence") >= MIN_CONFIDENCE), owned, 10)


RULE_RECOMMENDATIONS_SQL = RULES_SQL + """,
owners AS (SELECT customer_id, list(DISTINCT item_id) AS owned FROM train
           WHERE customer_id IN (SELECT customer_id FROM test) GROUP BY customer_id)
""" + RULE_SCORES_SQL + "SELECT * FROM ranked WHERE rank <= 10"


def export_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rules with every measure written as CSV (sides as JSON arrays) and read back."""
    import os

    from basketry.session import new_work_dir
    from basketry.sources import exports

    path = os.path.join(new_work_dir(spark, "rules-export"), "rules")
    exports.write_rules_csv(association_rules(spark, data_dir), path)
    return exports.read_rules_csv(spark, path).select(
        "antecedent", "consequent", "support", "confidence", "lift", "leverage", "conviction")


EXPORT_RULES_SQL = RULES_SQL + """
SELECT to_json(antecedent) AS antecedent, to_json(consequent) AS consequent, support,
       confidence, lift, leverage, conviction FROM rules
"""
