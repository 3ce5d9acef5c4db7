"""Customer, cancellation, common-buyer, list, ledger and factor jobs on small made-up tables with results worked out by hand."""

from __future__ import annotations

import os
from datetime import datetime

import numpy as np
import pytest

from basketry.operators import blending, cancellations, customers
from basketry.plans import ledger, profiling
from basketry.schema import INVOICE_LINES
from basketry.session import new_work_dir


def lines(spark, rows):
    """Made-up lines from (line_no, invoice, item, quantity, day, price, customer)."""
    return spark.createDataFrame(
        [(n, invoice, item, "TEXT", quantity, day and datetime.fromisoformat(day), price, customer, "UK",
          datetime(2012, 1, 1)) for n, invoice, item, quantity, day, price, customer in rows], INVOICE_LINES)


def test_scores_count_strictly_better_customers(spark):
    sold = lines(spark, [(1, "1", "A", 1, "2011-01-01", 5.0, 1), (2, "2", "A", 1, "2011-01-10", 5.0, 1),
                         (3, "3", "A", 2, "2011-01-10", 5.0, 2), (4, "4", "A", 1, "2011-01-10", 1.0, 3),
                         (5, "5", "A", 1, "2011-01-03", 30.0, 4), (6, "6", "A", 1, "2011-01-09", 7.0, 5),
                         (7, "6", "B", 1, "2011-01-09", 1.0, 5)])
    got = {r.customer_id: tuple(r)[1:] for r in customers.rfm_scores(sold).collect()}
    assert got == {1: (0, 2, 10.0, 5, 5, 4), 2: (0, 1, 10.0, 5, 4, 4), 3: (0, 1, 1.0, 5, 4, 1),
                   4: (7, 1, 30.0, 1, 4, 5), 5: (1, 1, 8.0, 2, 4, 2)}
    assert customers.rfm_scores(sold.limit(0)).count() == 0
    assert [tuple(r)[4:] for r in customers.rfm_scores(sold.filter("customer_id = 4")).collect()] == [(5, 5, 5)]


def test_cohorts_have_every_month(spark):
    sold = lines(spark, [(1, "1", "A", 1, "2010-12-31", 5.0, 1), (2, "2", "A", 2, "2011-03-01", 5.0, 1),
                         (3, "3", "A", 1, "2010-12-01", 1.0, 2), (4, "4", "A", 1, "2011-02-28", 4.0, 3)])
    got = {(str(r.cohort), r.months_since): tuple(r)[2:] for r in customers.cohort_retention(sold).collect()}
    assert got == {("2010-12-01", 0): (2, 2, 1.0, 6.0), ("2010-12-01", 1): (2, 0, 0.0, 0.0), ("2010-12-01", 2): (2, 0, 0.0, 0.0),
                   ("2010-12-01", 3): (2, 1, 0.5, 10.0), ("2011-02-01", 0): (1, 1, 1.0, 4.0), ("2011-02-01", 1): (1, 0, 0.0, 0.0)}
    assert customers.cohort_retention(sold.limit(0)).count() == 0


def test_cancellations_meet_the_latest_purchase_that_is_large_enough(spark):
    rows = [(1, "1", "A", 10, "2011-01-01", 5.0, 1), (2, "2", "A", 3, "2011-01-05", 5.0, 1), (3, "3", "A", 3, "2011-01-05", 6.0, 1),
            (4, "C4", "A", -3, "2011-01-05", 5.0, 1),   # the greater line_no of two at the same time
            (5, "C5", "A", -4, "2011-01-31", 5.0, 1),   # only the older purchase is large enough
            (6, "C6", "A", -11, "2011-02-01", 5.0, 1),  # none is
            (7, "C6", "A", -11, "2011-02-01", 5.0, 1),  # a repeat
            (8, "C8", "A", -1, "2010-12-01", 5.0, 1),   # before every purchase
            (9, "C9", "a", -1, "2011-02-01", 5.0, 1), (10, "C10", "A", -1, "2011-02-01", 5.0, 2),
            (11, "C11", "A", -1, "2011-02-01", 5.0, None), (12, "c12", "A", -1, "2011-02-01", 5.0, 1)]
    got = {r.line_no: (r.units, r.purchase_line_no, r.days_between) for r in cancellations.match_cancellations(lines(spark, rows)).collect()}
    assert got == {4: (3, 3, 0), 5: (4, 1, 30), 6: (11, None, None), 8: (1, None, None), 9: (1, None, None), 10: (1, None, None)}


def test_lists_are_blended_and_filled_up_without_repeats(spark):
    stored = spark.createDataFrame(
        [("x", 1, 1, "A"), ("x", 1, 2, "B"), ("y", 1, 1, "B"), ("y", 1, 4, "B"), ("y", 1, 2, "C"), ("y", 1, 0, "D"),
         ("x", 2, 1, "A"), ("x", 9, 1, "Z")], "model string, customer_id long, rank int, item_id string")
    bought = spark.createDataFrame([(1, "A"), (2, "A"), (2, "C"), (3, "A"), (3, "C"), (3, "D"), (2, "E"), (2, "D")],
                                   "customer_id long, item_id string")
    got = {c: [] for c in (1, 2, 3, 9)}
    for r in blending.serve(stored, bought, 3).orderBy("customer_id", "rank").collect():
        got[r.customer_id].append((r["rank"], r.item_id, r.score, r.source))
    assert got == {1: [(1, "B", 1.5, "blend"), (2, "C", 0.5, "blend"), (3, "D", None, "popular")],
                   2: [], 3: [(1, "E", None, "popular")],
                   9: [(1, "Z", 1.0, "blend"), (2, "A", None, "popular"), (3, "C", None, "popular")]}


HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"


def test_ledger_prefers_worksheet_lines_and_ignores_repeated_files(spark):
    sheet = lines(spark, [(1, "1", "A", 2, "2011-01-05", 1.5, 7), (2, "1", "A", 2, "2011-01-05", 1.5, 7), (3, "C2", "A", -2, "2011-01-05", 1.5, 7)])
    # Made-up export rows: one that the worksheet also holds, one twice, one invalid, one without customer.
    same, new = "1,A,TEXT,2,2011-01-05 00:00:00,1.5,7,UK", "9,B,TEXT,1,2/1/2011 9:05,4,8,UK"
    exports = spark.createDataFrame([("f", i, r) for i, r in enumerate([HEADER, same, new, new, "9,B,TEXT,x,2/1/2011 9:05,4,8,UK",
                                                                        "9,B,TEXT,1,2/1/2011 9:05,4,,UK"], 1)],
                                    "file_name string, row_no long, raw string")
    out = new_work_dir(spark, "ledger-test")
    want = {("worksheet", "2011-01-01", 1, 1, 1, 3.0), ("webshop", "2011-02-01", 1, 1, 1, 4.0)}
    for _ in range(2):
        report = ledger.monthly_sales(ledger.run_ledger_job(spark, sheet, exports, out)).collect()
        assert {(r.channel, str(r.month), *tuple(r)[2:]) for r in report} == want
    rejected = spark.read.parquet(os.path.join(out, "webshop", "quarantine")).collect()
    assert [(r.row_no, r.reason) for r in rejected] == [(5, "quantity")]


def test_ledger_holds_all_worksheet_revenue(spark, sf001):
    report = ledger.sales_ledger_job(spark, sf001)
    own = {r.month: r.revenue for r in report.filter("channel = 'worksheet'").collect()}
    assert own == pytest.approx({r.month: r.revenue for r in profiling.monthly_revenue(spark, sf001).collect()})
    assert report.filter("channel = 'webshop'").count() > 0
