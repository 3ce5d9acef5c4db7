"""Ingestion of raw web-shop export rows into typed invoice lines.

Each export file arrives as text rows ``(file_name, row_no, raw)``; row 1 is
the header ``InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,
CustomerID,Country``.  Valid rows become typed lines; invalid rows go to a
quarantine table with the first rule they break.  A file delivered twice is
ingested once, and re-running the same files changes nothing.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


FIELDS = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice",
          "CustomerID", "Country"]
# A closing mark is added to every row: it is the ninth field, and the last, when the row has eight.
_END = "#"
_CSV_SCHEMA = ", ".join(f"f{i} string" for i in range(len(FIELDS) + 2))
# No field equals this text, so an empty field parses as '' and a missing one as null.
_NO_NULL = "\u0000"

QUARANTINE_RULES = ["field_count", "quantity", "invoice_date", "unit_price", "customer_id"]


def _parse_date(text: Column) -> Column:
    slash = F.try_to_timestamp(text, F.lit("M/d/yyyy H:mm"))
    iso = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))
    parsed = (F.when(text.rlike(r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$"), slash)
              .when(text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), iso))
    return parsed.cast("timestamp_ntz")


def parse_rows(rows: DataFrame) -> DataFrame:
    """Every data row with its parsed fields and ``reason`` (null when valid).

    Copies of a row (same file and row number) collapse; the header row and
    blank rows are skipped.
    """
    data = (rows.dropDuplicates(["file_name", "row_no"])
            .filter((F.col("row_no") > 1) & (F.trim("raw") != "")))
    parsed = data.withColumn("_f", F.from_csv(
        F.concat("raw", F.lit("," + _END)), _CSV_SCHEMA, {"nullValue": _NO_NULL, "emptyValue": "", "escape": '"'}))
    f = [F.col(f"_f.f{i}") for i in range(len(FIELDS) + 2)]
    qty, date_text, price, cust = f[3], f[4], f[5], f[6]
    ts = _parse_date(date_text)
    reason = (F.when(~F.coalesce(f[8] == _END, F.lit(False)) | f[9].isNotNull(), "field_count")
              .when(~F.coalesce(qty.rlike(r"^-?\d+$"), F.lit(False)) | qty.try_cast("bigint").isNull(), "quantity")
              .when(ts.isNull(), "invoice_date")
              .when(~F.coalesce(price.rlike(r"^\d+(\.\d+)?$"), F.lit(False)), "unit_price")
              .when(~((cust == "") | F.coalesce(cust.rlike(r"^\d+(\.0)?$"), F.lit(False))
                      & F.regexp_replace(cust, r"\.0$", "").try_cast("bigint").isNotNull()), "customer_id"))
    desc = F.regexp_replace(f[2], r"^\s+|\s+$", "")
    return parsed.select(
        "file_name", "row_no", "raw", reason.alias("reason"),
        f[0].alias("invoice_id"), f[1].alias("item_id"),
        F.when(desc != "", desc).alias("description"),
        F.when(reason.isNull(), qty.try_cast("bigint")).alias("quantity"),
        F.when(reason.isNull(), ts).alias("invoice_ts"),
        F.when(reason.isNull(), price.cast("double")).alias("unit_price"),
        F.when(reason.isNull() & (cust != ""),
               F.regexp_replace(cust, r"\.0$", "").try_cast("bigint")).alias("customer_id"),
        f[7].alias("country"))


LINE_COLUMNS = ["file_name", "row_no", "invoice_id", "item_id", "description", "quantity",
                "invoice_ts", "unit_price", "customer_id", "country"]


@dataclass
class IngestResult:
    lines: DataFrame
    quarantine: DataFrame
    valid: int
    invalid: int
    repeated: int
    skipped_files: int


def ingest(spark: SparkSession, rows: DataFrame, table_dir: str) -> IngestResult:
    """Parse, quarantine and upsert export rows into the line table at ``table_dir``.

    Files that an earlier run finished are skipped: their names are written
    last, so a run stopped between its writes is done again.  The table is
    partitioned by file, and each file's partition is overwritten whole, which
    upserts on ``(file_name, row_no)``.
    """
    lines_path = os.path.join(table_dir, "lines")
    quarantine_path = os.path.join(table_dir, "quarantine")
    finished_path = os.path.join(table_dir, "finished")
    incoming = rows.join(_read(spark, finished_path, "file_name string"), "file_name", "left_anti")
    counts = incoming.agg(F.count(F.lit(1)).alias("rows"),
                          F.count_distinct("file_name", "row_no").alias("distinct")).collect()[0]
    skipped = (rows.select("file_name").distinct().count()
               - incoming.select("file_name").distinct().count())
    parsed = parse_rows(incoming).cache()
    valid = parsed.filter(F.col("reason").isNull()).select(*LINE_COLUMNS)
    bad = parsed.filter(F.col("reason").isNotNull()).select("file_name", "row_no", "raw",
                                                            "reason")
    for df, path in ((valid, lines_path), (bad, quarantine_path)):
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("file_name").parquet(path))
    n_valid, n_bad = valid.count(), bad.count()
    incoming.select("file_name").distinct().write.mode("append").parquet(finished_path)
    parsed.unpersist()
    return IngestResult(lines=_read(spark, lines_path, valid.schema), quarantine=_read(spark, quarantine_path, bad.schema),
                        valid=n_valid, invalid=n_bad,
                        repeated=int(counts["rows"]) - int(counts["distinct"]),
                        skipped_files=skipped)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    """A stored table with its declared schema, so one without rows or files is read as well."""
    return spark.read.schema(schema).parquet(path) if _exists(spark, path) else spark.createDataFrame([], schema)
