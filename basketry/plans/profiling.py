"""Queries that profile the line table and summarize sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import profile
from basketry.plans.common import CLEAN_LINES_SQL, HISTOGRAM_SQL, clean
from basketry.sources import tables


def line_table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five rows of the stored line table, as they are."""
    return tables.read_table(spark, data_dir, "invoice_lines").orderBy("line_no").limit(5)


LINE_TABLE_PREVIEW_SQL = "SELECT * FROM invoice_lines ORDER BY line_no LIMIT 5"


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the stored line table: type, non-null and null counts.
    NaN counts as a value, so the table is read as stored."""
    return profile.column_profile(tables.read_table(spark, data_dir, "invoice_lines"))


COLUMN_PROFILE_SQL = """
SELECT * FROM (VALUES
  ('line_no', 'bigint', (SELECT count(line_no) FROM invoice_lines)),
  ('invoice_id', 'string', (SELECT count(invoice_id) FROM invoice_lines)),
  ('item_id', 'string', (SELECT count(item_id) FROM invoice_lines)),
  ('description', 'string', (SELECT count(description) FROM invoice_lines)),
  ('quantity', 'bigint', (SELECT count(quantity) FROM invoice_lines)),
  ('invoice_ts', 'timestamp_ntz', (SELECT count(invoice_ts) FROM invoice_lines)),
  ('unit_price', 'double', (SELECT count(unit_price) FROM invoice_lines)),
  ('customer_id', 'bigint', (SELECT count(customer_id) FROM invoice_lines)),
  ('country', 'string', (SELECT count(country) FROM invoice_lines)),
  ('loaded_at', 'timestamp_ntz', (SELECT count(loaded_at) FROM invoice_lines))
) AS v("column", data_type, non_null)
CROSS JOIN LATERAL (SELECT (SELECT count(*) FROM invoice_lines) - non_null AS nulls)
"""


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_columns(tables.invoice_lines(spark, data_dir))


_DESCRIBE_ONE = """
SELECT '{c}' AS "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CASE WHEN {c}::VARCHAR IN ('nan', '-nan') THEN NULL ELSE {c}::DOUBLE END AS v
      FROM invoice_lines)
"""

DESCRIBE_COLUMNS_SQL = " UNION ALL ".join(
    _DESCRIBE_ONE.format(c=c) for c in ("quantity", "unit_price", "customer_id"))


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.dataset_overview(clean(spark, data_dir))


DATASET_OVERVIEW_SQL = CLEAN_LINES_SQL + """
SELECT count(*) AS lines, count(DISTINCT customer_id) AS customers,
       count(DISTINCT item_id) AS items, count(DISTINCT invoice_id) AS invoices,
       min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts
FROM clean
"""


def approx_dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_dataset_overview(tables.invoice_lines(spark, data_dir))


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.top_sellers(clean(spark, data_dir), 20)


TOP_SELLERS_SQL = CLEAN_LINES_SQL + """
SELECT (row_number() OVER (ORDER BY quantity DESC, description))::INTEGER AS rank,
       description, quantity
FROM (SELECT description, sum(quantity)::BIGINT AS quantity FROM clean
      WHERE description IS NOT NULL GROUP BY description
      ORDER BY quantity DESC, description LIMIT 20)
"""


def purchases_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.purchases_per_customer(clean(spark, data_dir))


PURCHASES_PER_CUSTOMER_SQL = CLEAN_LINES_SQL + """
SELECT customer_id, count(DISTINCT invoice_id) AS invoices FROM clean GROUP BY customer_id
"""


def products_per_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.products_per_invoice(clean(spark, data_dir))


PRODUCTS_PER_INVOICE_SQL = CLEAN_LINES_SQL + """
SELECT invoice_id, count(DISTINCT item_id) AS items FROM clean GROUP BY invoice_id
"""


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.monthly_revenue(clean(spark, data_dir))


MONTHLY_REVENUE_SQL = CLEAN_LINES_SQL + """
SELECT date_trunc('month', invoice_ts)::DATE AS month, sum(quantity * unit_price) AS revenue
FROM clean GROUP BY 1
"""


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.sales_summary(clean(spark, data_dir))


SALES_SUMMARY_SQL = CLEAN_LINES_SQL + """,
pc AS (SELECT customer_id, count(DISTINCT invoice_id) AS n FROM clean GROUP BY customer_id),
pi AS (SELECT invoice_id, count(DISTINCT item_id) AS n FROM clean GROUP BY invoice_id)
SELECT (SELECT avg(n) FROM pc) AS mean_invoices_per_customer,
       (SELECT median(n)::DOUBLE FROM pc) AS median_invoices_per_customer,
       (SELECT avg(n) FROM pi) AS mean_items_per_invoice,
       (SELECT sum(quantity * unit_price) FROM clean) AS total_revenue
"""


def purchase_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.purchase_histograms(clean(spark, data_dir), 50)


PURCHASE_HISTOGRAMS_SQL = CLEAN_LINES_SQL + """,
vals AS (
  SELECT 'invoices_per_customer' AS measure, count(DISTINCT invoice_id)::DOUBLE AS value
  FROM clean GROUP BY customer_id
  UNION ALL
  SELECT 'items_per_invoice', count(DISTINCT item_id)::DOUBLE FROM clean GROUP BY invoice_id)
""" + HISTOGRAM_SQL.format(bins=50)


def approx_basket_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_basket_size_quantiles(clean(spark, data_dir))
