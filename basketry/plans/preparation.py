"""Queries of the preparation stage: loading, cleaning, features, splits."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import cleaning, interactions, products, split
from basketry.plans.common import CLEAN_LINES_SQL, clean, split_lines
from basketry.session import new_work_dir
from basketry.sources import tables
from basketry.sources.lines import load_invoice_lines as _load


def load_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed line table, written below the shared folder and read back."""
    out = os.path.join(new_work_dir(spark, "lines"), "invoice_lines")
    return _load(spark, data_dir, out).table


LOAD_INVOICE_LINES_SQL = """
SELECT line_no, invoice_id, item_id, description, quantity, invoice_ts,
       CASE WHEN unit_price::VARCHAR IN ('nan', '-nan') THEN NULL ELSE unit_price END AS unit_price,
       customer_id, country, loaded_at
FROM invoice_lines
"""


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(spark, data_dir)


CLEAN_TRANSACTIONS_SQL = CLEAN_LINES_SQL + "SELECT * FROM clean"


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaning_audit(tables.invoice_lines(spark, data_dir))


CLEANING_AUDIT_SQL = """
WITH raw AS (
  SELECT *, CASE WHEN unit_price::VARCHAR IN ('nan', '-nan') THEN NULL ELSE unit_price END AS price FROM invoice_lines),
charged AS (
  SELECT *, CASE WHEN customer_id IS NULL THEN 1
                 WHEN coalesce(starts_with(invoice_id, 'C'), false) THEN 2
                 WHEN NOT coalesce(quantity > 0, false) THEN 3
                 WHEN NOT coalesce(price > 0, false) THEN 4 END AS step FROM raw),
ranked AS (
  SELECT row_number() OVER (
      PARTITION BY invoice_id, item_id, description, quantity, invoice_ts, price,
                   customer_id, country ORDER BY line_no) AS rn
  FROM charged WHERE step IS NULL),
steps(step, reason) AS (VALUES (1, 'null_customer'), (2, 'cancelled'), (3, 'bad_quantity'),
                               (4, 'bad_price'), (5, 'duplicate'), (6, 'kept')),
counts AS (
  SELECT step, count(*) AS n FROM charged WHERE step IS NOT NULL GROUP BY step
  UNION ALL SELECT 5, count(*) FROM ranked WHERE rn > 1
  UNION ALL SELECT 6, count(*) FROM ranked WHERE rn = 1)
SELECT s.step::INTEGER AS step, s.reason, coalesce(sum(c.n), 0)::BIGINT AS rows
FROM steps s LEFT JOIN counts c USING (step) GROUP BY s.step, s.reason
"""


def transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.transaction_features(clean(spark, data_dir))


TRANSACTION_FEATURES_SQL = CLEAN_LINES_SQL + """
SELECT line_no, quantity * unit_price AS total_price,
       year(invoice_ts)::INTEGER AS year, month(invoice_ts)::INTEGER AS month,
       day(invoice_ts)::INTEGER AS day, ((dayofweek(invoice_ts) + 6) % 7)::INTEGER AS day_of_week,
       hour(invoice_ts)::INTEGER AS hour
FROM clean
"""


def filter_top_products(spark: SparkSession, data_dir: str, top_n: int = 500) -> DataFrame:
    lines = clean(spark, data_dir).select("line_no", "item_id", "quantity")
    return products.filter_top_products(lines, top_n).select("line_no")


_TOP_QUANTITY_SQL = """,
top_items AS (
  SELECT item_id FROM clean GROUP BY item_id
  ORDER BY sum(quantity) DESC, item_id LIMIT 500)
"""

FILTER_TOP_PRODUCTS_SQL = CLEAN_LINES_SQL + _TOP_QUANTITY_SQL + """
SELECT line_no FROM clean WHERE item_id IN (SELECT item_id FROM top_items)
"""


def product_filter_report(spark: SparkSession, data_dir: str, top_n: int = 500) -> DataFrame:
    return products.product_filter_report(clean(spark, data_dir), top_n)


PRODUCT_FILTER_REPORT_SQL = CLEAN_LINES_SQL + _TOP_QUANTITY_SQL + """,
kept AS (SELECT * FROM clean WHERE item_id IN (SELECT item_id FROM top_items))
SELECT (SELECT count(DISTINCT item_id) FROM clean) AS items_before,
       (SELECT count(DISTINCT item_id) FROM kept) AS items_after,
       (SELECT count(*) FROM clean) AS lines_before,
       (SELECT count(*) FROM kept) AS lines_after,
       100.0 * (SELECT count(*) FROM kept) / nullif((SELECT count(*) FROM clean), 0)
         AS pct_lines_kept
"""


def user_item_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return interactions.user_item_interactions(clean(spark, data_dir))


USER_ITEM_INTERACTIONS_SQL = CLEAN_LINES_SQL + """
SELECT customer_id, item_id, sum(quantity)::BIGINT AS quantity,
       sum(quantity * unit_price) AS total_price, count(*) AS num_purchases
FROM clean GROUP BY customer_id, item_id
"""


def interaction_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    return interactions.interaction_sparsity(
        interactions.user_item_interactions(clean(spark, data_dir)))


INTERACTION_SPARSITY_SQL = CLEAN_LINES_SQL + """,
pairs AS (SELECT DISTINCT customer_id, item_id FROM clean)
SELECT count(*) AS pairs, count(DISTINCT customer_id) AS customers,
       count(DISTINCT item_id) AS items,
       1 - count(*)::DOUBLE / nullif(count(DISTINCT customer_id)::DOUBLE
                                     * count(DISTINCT item_id)::DOUBLE, 0) AS sparsity
FROM pairs
"""


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.product_catalog(clean(spark, data_dir))


PRODUCT_CATALOG_SQL = CLEAN_LINES_SQL + """,
firsts AS (
  SELECT item_id, description, min(line_no) AS first_line FROM clean
  WHERE description IS NOT NULL GROUP BY item_id, description)
SELECT item_id, arg_max(description, first_line) AS description FROM firsts GROUP BY item_id
"""


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_lines(spark, data_dir).select("line_no", "split", "cutoff")


TEMPORAL_SPLIT_SQL = CLEAN_LINES_SQL + "SELECT line_no, split, cutoff FROM split"


def user_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.user_split(clean(spark, data_dir)).select("line_no", "split")


def split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.split_report(split_lines(spark, data_dir))


SPLIT_REPORT_SQL = CLEAN_LINES_SQL + """,
sides(split) AS (VALUES ('train'), ('test')),
per_side AS (
  SELECT split, count(*) AS lines, count(DISTINCT customer_id) AS customers,
         min(invoice_ts)::DATE AS first_day, max(invoice_ts)::DATE AS last_day
  FROM split GROUP BY split),
shared AS (
  SELECT count(*) AS n FROM (SELECT customer_id FROM split GROUP BY customer_id
                             HAVING count(DISTINCT split) = 2))
SELECT s.split, coalesce(p.lines, 0)::BIGINT AS lines,
       coalesce(p.customers, 0)::BIGINT AS customers, p.first_day, p.last_day,
       (SELECT n FROM shared)::BIGINT AS shared_customers
FROM sides s LEFT JOIN per_side p USING (split)
"""


def ingest_sheet_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows ingested into a new line table, then ingested again to show
    that a repeated delivery changes nothing."""
    from basketry.sources import sheets

    table_dir = new_work_dir(spark, "sheet-lines")
    rows = tables.sheet_rows(spark, data_dir)
    sheets.ingest(spark, rows, table_dir)
    return sheets.ingest(spark, rows, table_dir).lines
