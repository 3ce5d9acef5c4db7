"""Queries about customers: scores, cohorts and what they send back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import cancellations, customers
from basketry.plans.common import CLEAN_LINES_SQL, clean
from basketry.sources import tables


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer scored by how recently, how often and for how much they bought."""
    return customers.rfm_scores(clean(spark, data_dir))


CUSTOMER_RFM_SQL = CLEAN_LINES_SQL + """,
customers AS (
  SELECT customer_id,
         date_diff('day', max(invoice_ts)::DATE, (SELECT max(invoice_ts)::DATE FROM clean))::INTEGER AS recency_days,
         count(DISTINCT invoice_id) AS frequency, round(sum(quantity * unit_price), 2) AS monetary
  FROM clean GROUP BY customer_id),
better AS (
  SELECT *, count(*) OVER () AS n, rank() OVER (ORDER BY recency_days) - 1 AS r,
         rank() OVER (ORDER BY frequency DESC) - 1 AS f, rank() OVER (ORDER BY monetary DESC) - 1 AS m
  FROM customers)
SELECT customer_id, recency_days, frequency, monetary, (5 - 5 * r // n)::INTEGER AS r_score,
       (5 - 5 * f // n)::INTEGER AS f_score, (5 - 5 * m // n)::INTEGER AS m_score
FROM better
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by month of their first purchase: how many buy in each later month, and what they spend."""
    return customers.cohort_retention(clean(spark, data_dir))


COHORT_RETENTION_SQL = CLEAN_LINES_SQL + """,
monthly AS (
  SELECT customer_id, date_trunc('month', invoice_ts)::DATE AS month, sum(quantity * unit_price) AS revenue
  FROM clean GROUP BY ALL),
placed AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort FROM monthly),
cohorts AS (SELECT cohort, count(DISTINCT customer_id) AS customers FROM placed GROUP BY cohort),
grid AS (
  SELECT cohort, customers, unnest(range(0, date_diff('month', cohort, (SELECT max(month) FROM monthly)) + 1)) AS since
  FROM cohorts)
SELECT g.cohort, g.since::INTEGER AS months_since, g.customers, count(p.customer_id) AS active,
       count(p.customer_id) / g.customers AS retention, coalesce(sum(p.revenue), 0) AS revenue
FROM grid g LEFT JOIN placed p ON p.cohort = g.cohort AND date_diff('month', p.cohort, p.month) = g.since
GROUP BY g.cohort, g.since, g.customers
"""


def match_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cancelled line with the purchase it most likely undoes."""
    return cancellations.match_cancellations(tables.invoice_lines(spark, data_dir))


MATCH_CANCELLATIONS_SQL = CLEAN_LINES_SQL + """,
cancelled AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY invoice_id, item_id, description, quantity, invoice_ts, unit_price,
                   customer_id, country ORDER BY line_no) AS rn
    FROM raw WHERE customer_id IS NOT NULL AND starts_with(invoice_id, 'C') AND quantity < 0) WHERE rn = 1),
fitting AS (
  SELECT c.line_no, c.customer_id, c.item_id, -c.quantity AS units, p.line_no AS purchase_line_no,
         date_diff('day', p.invoice_ts::DATE, c.invoice_ts::DATE)::INTEGER AS days_between,
         row_number() OVER (PARTITION BY c.line_no ORDER BY p.invoice_ts DESC, p.line_no DESC) AS place
  FROM cancelled c LEFT JOIN clean p
    ON p.customer_id = c.customer_id AND p.item_id = c.item_id AND p.invoice_ts <= c.invoice_ts AND p.quantity >= -c.quantity)
SELECT line_no, customer_id, item_id, units, purchase_line_no, days_between FROM fitting WHERE place = 1
"""
