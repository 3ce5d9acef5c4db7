"""Streaming cleaning with a restart, sheet ingestion and the interaction upsert,
on small made-up inputs."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from basketry.operators import cleaning
from basketry.session import new_work_dir
from basketry.sources import sheets


def t(s):
    return datetime.strptime(s, "%Y-%m-%d %H:%M")


# Made-up invoice lines: a repeat arriving in a later file, a cancellation,
# a line loaded too late for its day, and a line without a customer.
WAVES = [
    [(1, "10", "A", "MUG", 2, t("2011-01-03 10:00"), 1.5, 1, "UK", t("2011-01-03 11:00")),
     (2, "10", "B", "BOWL", 1, t("2011-01-03 10:00"), 4.0, 1, "UK", t("2011-01-03 11:00")),
     (3, "C11", "A", "MUG", -1, t("2011-01-03 12:00"), 1.5, 1, "UK", t("2011-01-03 13:00"))],
    [(4, "12", "A", "MUG", 3, t("2011-01-04 09:00"), 1.5, 2, "UK", t("2011-01-04 10:00")),
     (5, "13", "C", None, 1, t("2011-01-04 09:00"), 2.0, None, "UK", t("2011-01-04 10:00"))],
    [(6, "10", "A", "MUG", 2, t("2011-01-03 10:00"), 1.5, 1, "UK", t("2011-01-09 11:00")),
     (7, "14", "B", "BOWL", 2, t("2011-01-03 15:00"), 4.0, 3, "UK", t("2011-01-09 12:00")),
     (8, "15", "B", "BOWL", 1, t("2011-02-01 08:00"), 4.0, 3, "UK", t("2011-02-01 09:00"))],
]


HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
# Made-up export rows, one per validity rule, plus a blank row and a copy.
SHEET = [
    ("f1.csv", 1, HEADER),
    ("f1.csv", 2, '500,A1,"  CUP, BLUE ",3,1/5/2011 9:05,2.10,14377.0,United Kingdom'),
    ("f1.csv", 3, "501,A2,PLATE,twelve,1/5/2011 9:05,2.10,14377,United Kingdom"),
    ("f1.csv", 4, "502,A3,BOWL,2,2011-02-30 10:00:00,1.00,14377,United Kingdom"),
    ("f1.csv", 5, "503,A4,JUG,1,2011-01-05 10:00:00,£2.10,,France"),
    ("f1.csv", 6, "504,A5,SPOON,1,2011-01-05 10:00:00"),
    ("f1.csv", 7, "505,A6,,-2,2011-01-05 10:00:00,0.5,,France"),
    ("f1.csv", 8, ""),
    ("f1.csv", 8, ""),
    ("f1.csv", 9, "506,A7,FORK,1,2011-01-05 10:00:00,0.5,12x,France"),
]


def test_ingest_parses_and_quarantines(spark):
    rows = spark.createDataFrame(SHEET, "file_name string, row_no bigint, raw string")
    out = new_work_dir(spark, "sheet-test")
    first = sheets.ingest(spark, rows, out)
    got = {r.row_no: r for r in first.lines.collect()}
    assert sorted(got) == [2, 7]
    assert got[2].description == "CUP, BLUE" and got[2].customer_id == 14377
    assert got[2].invoice_ts == t("2011-01-05 09:05") and got[2].unit_price == 2.10
    assert got[7].description is None and got[7].customer_id is None and got[7].quantity == -2
    reasons = {r.row_no: r.reason for r in first.quarantine.collect()}
    assert reasons == {3: "quantity", 4: "invoice_date", 5: "unit_price", 6: "field_count",
                       9: "customer_id"}
    assert first.repeated == 1
    again = sheets.ingest(spark, rows, out)
    assert again.valid == 0 and again.skipped_files == 1 and again.lines.count() == 2


def test_ingest_reads_quotes_and_counts_fields(spark, tmp_path):
    # Made-up export rows.
    good = ['1,A,"12"" PLATE, RED",2,1/2/2011 9:05,1.5,7.0,France', "1,B,\t MUG\\ ,1,1/2/2011 9:05,2,,"]
    bad = ["1,C,CUP,1,1/2/2011 9:05,2,7,France,", "1,D,CUP,99999999999999999999,1/2/2011 9:05,2,7,France", "1,E,CUP,1"]

    def rows(name, data):
        return spark.createDataFrame([(name, i + 1, r) for i, r in enumerate(["header"] + data)],
                                     "file_name string, row_no long, raw string")

    mixed = sheets.ingest(spark, rows("m", good + bad), str(tmp_path / "mixed"))
    assert {r.item_id: r.description for r in mixed.lines.collect()} == {"A": '12" PLATE, RED', "B": "MUG\\"}
    assert {r.row_no: r.reason for r in mixed.quarantine.collect()} == {4: "field_count", 5: "quantity", 6: "field_count"}
    for name, data, counts in (("valid", good, (2, 0)), ("invalid", bad, (0, 3))):
        result = sheets.ingest(spark, rows(name, data), str(tmp_path / name))
        assert (result.lines.count(), result.quarantine.count()) == counts


def test_ingest_repeats_a_run_stopped_between_its_writes(spark, tmp_path):
    rows = spark.createDataFrame([("f", 1, "header"), ("f", 2, "1,A,CUP,1,1/2/2011 9:05,2,7,France"), ("f", 3, "cut,off")],
                                 "file_name string, row_no long, raw string")
    valid = sheets.parse_rows(rows).filter("reason is null").select(*sheets.LINE_COLUMNS)
    valid.write.partitionBy("file_name").parquet(str(tmp_path / "lines"))  # what a stopped run leaves
    result = sheets.ingest(spark, rows, str(tmp_path))
    assert (result.lines.count(), result.quarantine.count(), result.skipped_files) == (1, 1, 0)
    assert sheets.ingest(spark, rows, str(tmp_path)).skipped_files == 1
