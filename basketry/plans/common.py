"""Inputs shared by the queries: clean lines and the temporal split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.cleaning import clean_lines, purchase_filter
from basketry.operators.split import temporal_split, train_test
from basketry.sources import tables

# DuckDB text shared by the reference SQL of the queries: the typed line table,
# the clean lines and the temporal split at one month.
CLEAN_LINES_SQL = """
WITH raw AS (
  SELECT line_no, invoice_id, item_id, description, quantity, invoice_ts,
         CASE WHEN unit_price::VARCHAR IN ('nan', '-nan') THEN NULL ELSE unit_price END AS unit_price,
         customer_id, country, loaded_at
  FROM invoice_lines),
passing AS (
  SELECT * FROM raw
  WHERE customer_id IS NOT NULL AND NOT coalesce(starts_with(invoice_id, 'C'), false)
    AND quantity > 0 AND unit_price > 0),
clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY invoice_id, item_id, description, quantity, invoice_ts, unit_price,
                   customer_id, country ORDER BY line_no) AS rn
    FROM passing) WHERE rn = 1),
cut AS (SELECT max(invoice_ts) - INTERVAL 1 MONTH AS cutoff FROM clean),
split AS (
  SELECT clean.*, CASE WHEN invoice_ts < cutoff THEN 'train' ELSE 'test' END AS split, cutoff
  FROM clean, cut),
train AS (SELECT * FROM split WHERE split = 'train'),
test AS (SELECT * FROM split WHERE split = 'test')
"""

# DuckDB text of an equal-width histogram over a CTE ``vals(measure, value)``;
# ``bins`` is filled in with str.format.
HISTOGRAM_SQL = """,
rng AS (
  SELECT measure,
         CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END::DOUBLE AS lo,
         CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END::DOUBLE AS hi
  FROM vals WHERE value IS NOT NULL GROUP BY measure),
bins AS (SELECT measure, lo, hi, b FROM rng, range(0, {bins}) t(b)),
counted AS (
  SELECT v.measure, least(floor((v.value - r.lo) * {bins} / (r.hi - r.lo)), {bins} - 1)::BIGINT AS b,
         count(*) AS n
  FROM vals v JOIN rng r USING (measure) WHERE v.value IS NOT NULL GROUP BY ALL)
SELECT bins.measure, bins.b::INTEGER AS bin, lo + b * (hi - lo) / {bins} AS low,
       lo + (b + 1) * (hi - lo) / {bins} AS high, coalesce(n, 0)::BIGINT AS count
FROM bins LEFT JOIN counted USING (measure, b)
"""


# The same with the lines restricted to the 500 items of largest summed
# quantity before the split, as the preparation job does.
PREPARED_LINES_SQL = CLEAN_LINES_SQL.replace(
    "cut AS (SELECT max(invoice_ts) - INTERVAL 1 MONTH AS cutoff FROM clean)",
    "kept AS (SELECT * FROM clean WHERE item_id IN (\n"
    "  SELECT item_id FROM clean GROUP BY item_id ORDER BY sum(quantity) DESC, item_id\n"
    "  LIMIT 500)),\n"
    "cut AS (SELECT max(invoice_ts) - INTERVAL 1 MONTH AS cutoff FROM kept)").replace(
    "FROM clean, cut)", "FROM kept, cut)").replace("SELECT clean.*,", "SELECT kept.*,")


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_lines(tables.invoice_lines(spark, data_dir))


def split_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines split at one month before the last purchase.

    The cutoff is computed first, as one value, from the filtered lines
    (repeats share their invoice time, so no dedupe is needed for it).  As a
    literal it lets Spark reuse the cleaning stage between the branches of a
    query and prune time-partitioned input.
    """
    raw = tables.invoice_lines(spark, data_dir)
    month_before = F.max("invoice_ts") - F.make_ym_interval(F.lit(0), F.lit(1))
    value = raw.filter(purchase_filter()).agg(month_before.cast("string")).collect()[0][0]
    cutoff = F.lit(value).cast("timestamp_ntz") if value is not None else None
    return temporal_split(clean_lines(raw), cutoff=cutoff)


def train_and_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return train_test(split_lines(spark, data_dir))


def histories(lines: DataFrame) -> DataFrame:
    """Distinct (customer, item) pairs."""
    return lines.select("customer_id", "item_id").distinct()
