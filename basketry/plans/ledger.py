"""One clean sales ledger from worksheet lines and web-shop exports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.cleaning import purchase_filter
from basketry.schema import LINE_CONTENT
from basketry.session import new_work_dir
from basketry.sources import sheets, tables
from basketry.streaming.store import Snapshots, list_batches

WORKSHEET, WEBSHOP = "worksheet", "webshop"


def unite(worksheet: DataFrame, webshop: DataFrame) -> DataFrame:
    """Purchases of both channels, each once, with ``channel`` and the worksheet's ``line_no``.

    A purchase that both channels hold counts as a worksheet line.
    """
    own = worksheet.select(*LINE_CONTENT, "line_no", F.lit(False).alias("shop"))
    sold = own.unionByName(webshop.select(*LINE_CONTENT, F.lit(None).cast("long").alias("line_no"), F.lit(True).alias("shop")))
    once = sold.filter(purchase_filter()).groupBy(*LINE_CONTENT).agg(F.min("line_no").alias("line_no"), F.min("shop").alias("shop"))
    return once.select(F.when(F.col("shop"), WEBSHOP).otherwise(WORKSHEET).alias("channel"), "line_no", *LINE_CONTENT)


def monthly_sales(ledger: DataFrame) -> DataFrame:
    """Lines, invoices, customers and revenue per channel and month."""
    month = F.trunc(F.to_date("invoice_ts"), "month")
    return ledger.groupBy("channel", month.alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("invoice_id").alias("invoices"),
        F.count_distinct("customer_id").alias("customers"), F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"))


def run_ledger_job(spark: SparkSession, lines: DataFrame, export_rows: DataFrame, out_dir: str) -> DataFrame:
    """Take in the export files that are new to ``out_dir``, write the next ledger there and return it.

    ``out_dir`` keeps the parsed export lines, the rejected rows with their reason
    and a ledger per run.  A file that arrives again under its name is not read
    twice, so a run can be repeated.
    """
    shop = sheets.ingest(spark, export_rows, os.path.join(out_dir, "webshop")).lines
    ledgers = Snapshots(spark, out_dir, "ledger")
    ledgers.write(unite(lines, shop), max(list_batches(spark, ledgers.path), default=-1) + 1)
    return ledgers.current()


def sales_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales per channel from a new ledger of all lines and exports."""
    return monthly_sales(run_ledger_job(spark, tables.invoice_lines(spark, data_dir), tables.sheet_rows(spark, data_dir),
                                        new_work_dir(spark, "ledger")))
