"""Repeat purchases, purchases that follow, folded-in items and paired models on small made-up tables, worked out by hand."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from basketry.operators import evaluation, new_items, repurchase


def bought(spark, rows):
    """Made-up purchases from (customer, item, invoice, time)."""
    return spark.createDataFrame([(c, i, n, datetime.fromisoformat(t)) for c, i, n, t in rows],
                                 "customer_id long, item_id string, invoice_id string, invoice_ts timestamp_ntz")


def test_regular_items_count_invoices(spark):
    sold = bought(spark, [(1, "A", "1", "2011-01-01"), (1, "A", "1", "2011-01-01"), (1, "B", "1", "2011-01-01"), (1, "B", "2", "2011-01-03"),
                          (1, "C", "2", "2011-01-03"), (1, "D", "2", "2011-01-03"), (2, "A", "3", "2011-01-01")])
    got = [(r.customer_id, r["rank"], r.item_id, r.purchases, r.last_ts.day) for r in repurchase.regular_items(sold, 3).collect()]
    assert sorted(got) == [(1, 1, "B", 2, 3), (1, 2, "C", 1, 3), (1, 3, "D", 1, 3), (2, 1, "A", 1, 1)]


@pytest.mark.parametrize("items_a_part", [1, 2, 256])
def test_next_purchases_follow_first_purchases(spark, items_a_part):
    sold = bought(spark, [
        (1, "A", "1", "2011-01-01 23:00"), (1, "B", "2", "2011-01-02 01:00"), (1, "A", "3", "2011-02-01"), (1, "C", "2", "2011-01-02 01:00"),
        (2, "A", "4", "2011-01-01"), (2, "B", "5", "2011-01-05"), (3, "B", "6", "2011-01-01"), (3, "A", "7", "2011-01-11"),
        (4, "D", "8", "2011-01-01")])
    got = {(r.item_id, r["rank"]): tuple(r)[2:] for r in repurchase.next_purchases(sold, 25, 10, items_a_part).collect()}
    # B and C are bought at the same time by customer 1, so neither follows the other.
    assert got == {("A", 1): ("B", 2, 2 / 3, round(4 / 9 / 0.75, 9), 2.5), ("A", 2): ("C", 1, 1 / 3, round(1 / 9 / 0.25, 9), 1.0),
                   ("B", 1): ("A", 1, 1 / 3, round(1 / 9 / 0.75, 9), 10.0)}
    assert {r.next_item_id for r in repurchase.next_purchases(sold, 50, 10, items_a_part).collect()} == {"B"}
    assert repurchase.next_purchases(sold.limit(0)).count() == 0


def test_new_items_lie_between_those_on_their_invoices(spark):
    sold = spark.createDataFrame([("1", "new"), ("1", "new"), ("1", "x"), ("2", "new"), ("2", "x"), ("2", "y"), ("3", "y"), ("4", "alone"),
                                  ("5", "new"), ("5", "zero"), ("6", "zero"), ("6", "y"), ("7", "y")], "invoice_id string, item_id string")
    vectors = spark.createDataFrame([("x", [2.0, 0.0]), ("y", [0.0, 5.0]), ("zero", [0.0, 0.0]), ("bad", [1.0, float("nan")]),
                                     ("worse", [None, 1.0])], "item_id string, vector array<float>")
    got = {r.item_id: r for r in new_items.fold_in_items(sold, vectors).collect()}
    assert set(got) == {"new", "zero"}
    assert (got["new"].invoices, got["new"].known_items) == (2, 2)
    length = (1 + 1 / 16) ** 0.5
    assert got["new"].vector == pytest.approx([1 / length, 0.25 / length]) and got["zero"].vector == pytest.approx([0, 1])


def test_models_are_compared_on_customers_both_serve(spark):
    lists = spark.createDataFrame(
        [("x", 1, 1, "A"), ("y", 1, 1, "B"), ("x", 2, 1, "B"), ("y", 2, 1, "A"), ("y", 2, 2, "B"), ("x", 3, 2, "A"), ("y", 3, 1, "A"),
         ("x", 4, 1, "A"), ("y", 9, 1, "A"), ("z", 9, 1, "A")], "model string, customer_id long, rank int, item_id string")
    truth = spark.createDataFrame([(1, "A"), (2, "A"), (3, "A"), (4, "A")], "customer_id long, item_id string")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in evaluation.paired_comparison(lists, truth, (1, 2)).collect()}
    assert got["x", "y", 1] == (2, 1, 1, 0.0, 1.0)  # differences 1 and -1
    third = round(-2 / 3, 9)                        # differences 1, -2/3 and 0
    mean = (1 + third) / 3
    spread = (((1 - mean) ** 2 + (third - mean) ** 2 + mean ** 2) / 2 / 3) ** 0.5
    assert got["x", "y", 2] == pytest.approx((3, 1, 1, mean, spread))
    assert got["x", "z", 1] == got["y", "z", 2] == (0, 0, 0, None, None) and len(got) == 6
    turned = evaluation.paired_comparison(lists.withColumn("model", F.translate("model", "xy", "yx")), truth, (1, 2))
    assert {r.k: -r.mean_diff for r in turned.filter("model_b = 'y'").collect()} == pytest.approx({1: 0.0, 2: mean})
