"""Small hand-built cases that pin the semantics of cleaning, splits, rules,
metrics, similarity and histograms.  All rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from basketry.sources import tables
from basketry.functions.histogram import equal_width_histogram
from basketry.operators import cleaning, evaluation, profile, rules
from basketry.operators import popularity, split
from basketry.schema import INVOICE_LINES


def ts(s):
    return datetime.strptime(s, "%Y-%m-%d %H:%M")


CLEANING_ROWS = [
    (1, "1001", "A", "MUG", 2, ts("2011-01-31 10:00"), 1.5, 1),
    (2, "1001", "A", "MUG", 2, ts("2011-01-31 10:00"), 1.5, 1),
    (3, "1001", "B", "BOWL", 1, ts("2011-01-31 10:00"), 4.0, 1),
    (4, "C1002", "A", "MUG", -2, ts("2011-02-01 09:00"), 1.5, 1),
    (5, "1003", "A", "MUG", 3, ts("2011-02-10 11:00"), 1.5, None),
    (6, "1004", "B", "BOWL", 0, ts("2011-02-28 09:00"), 4.0, 2),
    (7, "1004", "C", "JUG", 1, ts("2011-02-28 09:00"), 0.0, 2),
    (8, "1004", "A", "RED MUG", 5, ts("2011-02-28 09:00"), 1.5, 2),
    (9, "1005", "A", "MUG", 1, ts("2011-03-31 12:50"), 1.5, 1),
    (10, "1005", "A", "MUG", 4, ts("2011-03-31 12:50"), 1.5, 1),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(n, inv, item, desc, q, t, p, c, "United Kingdom", t)
            for n, inv, item, desc, q, t, p, c in CLEANING_ROWS]
    return spark.createDataFrame(rows, INVOICE_LINES)


def test_cleaning_keeps_five_lines(lines):
    kept = sorted(r.line_no for r in cleaning.clean_lines(lines).collect())
    assert kept == [1, 3, 8, 9, 10]


def test_nan_price_and_lower_case_c(spark):
    rows = [(1, "c1", "A", "X", 1, ts("2011-01-01 10:00"), 1.0, 1, "UK", ts("2011-01-01 10:00")),
            (2, "2", "A", "X", 1, ts("2011-01-01 10:00"), float("nan"), 1, "UK",
             ts("2011-01-01 10:00"))]
    kept = [r.line_no for r in cleaning.clean_lines(spark.createDataFrame(rows, INVOICE_LINES))
            .collect()]
    assert kept == [1]


def test_cleaning_audit_charges_first_rule(lines):
    got = {r.reason: r.rows for r in cleaning.cleaning_audit(lines).collect()}
    assert got == {"null_customer": 1, "cancelled": 1, "bad_quantity": 1, "bad_price": 1,
                   "duplicate": 1, "kept": 5}


def test_weekdays_and_monthly_revenue(lines):
    clean = cleaning.clean_lines(lines)
    days = [r.day_of_week for r in cleaning.transaction_features(clean).orderBy("line_no")
            .collect()]
    assert days == [0, 0, 0, 3, 3]
    revenue = [r.revenue for r in profile.monthly_revenue(clean).orderBy("month").collect()]
    assert revenue == pytest.approx([7.0, 7.5, 7.5])


def test_cutoff_keeps_time_of_day(lines):
    out = split.temporal_split(cleaning.clean_lines(lines)).orderBy("line_no").collect()
    assert out[0].cutoff == ts("2011-02-28 12:50")
    assert [r.split for r in out] == ["train", "train", "train", "test", "test"]


def test_user_split_counts(spark):
    rows, n = [], 0
    for customer, count in ((1, 4), (2, 5), (3, 6), (4, 10), (5, 11)):
        for _ in range(count):
            n += 1
            rows.append((n, f"{n}", "A", "X", 1, ts("2011-01-01 10:00"), 1.0, customer, "UK",
                         ts("2011-01-01 10:00")))
    df = spark.createDataFrame(rows, INVOICE_LINES)
    out = split.user_split(df)
    tests = {r.customer_id: r["count"] for r in
             out.filter(F.col("split") == "test").groupBy("customer_id").count().collect()}
    assert {c: tests.get(c, 0) for c in range(1, 6)} == {1: 0, 2: 1, 3: 2, 4: 2, 5: 3}
    assert out.count() == n
    again = split.user_split(df)
    assert sorted(r.line_no for r in out.filter("split = 'test'").collect()) == \
        sorted(r.line_no for r in again.filter("split = 'test'").collect())


@pytest.fixture(scope="module")
def five_baskets(spark):
    return spark.createDataFrame(
        [("1", ["A", "B", "C"]), ("2", ["A", "B", "C"]), ("3", ["A", "B"]), ("4", ["A", "D"]),
         ("5", ["C", "D"])], "invoice_id string, items array<string>")


def test_itemsets_and_multi_item_rules(five_baskets):
    its = rules.frequent_itemsets(five_baskets, 0.4)
    counts = {"".join(r["items"]): r.freq for r in its.collect()}
    assert counts == {"A": 4, "B": 3, "C": 3, "D": 2, "AB": 3, "AC": 2, "BC": 2, "ABC": 2}
    all_rules = rules.association_rules(its, min_lift=None)
    assert all_rules.count() == 12
    kept = all_rules.filter("confidence >= 0.2 AND lift >= 1.0")
    assert kept.count() == 10
    by = {("".join(r.antecedent), "".join(r.consequent)): r for r in all_rules.collect()}
    assert by[("A", "BC")].confidence == pytest.approx(0.5)
    assert by[("A", "BC")].lift == pytest.approx(1.25)
    assert by[("B", "AC")].lift == pytest.approx(5 / 3)
    assert by[("A", "C")].lift == pytest.approx(0.8333333, rel=1e-6)
    assert by[("B", "A")].conviction == float("inf")


def test_rule_scores_for_an_owner_of_a(spark, five_baskets):
    its = rules.frequent_itemsets(five_baskets, 0.4)
    strong = rules.association_rules(its).filter("confidence >= 0.2")
    owned = spark.createDataFrame([(1, "A")], "customer_id bigint, item_id string")
    got = {r.item_id: r.score for r in rules.recommend_from_rules(strong, owned, 10).collect()}
    assert got == pytest.approx({"B": 0.9375, "C": 0.625})


def test_support_threshold_is_exact(spark):
    rows = [(str(i), ["X", "Y"] if i < 7 else ["Y"]) for i in range(100)]
    b = spark.createDataFrame(rows, "invoice_id string, items array<string>")
    items = {tuple(r["items"]) for r in rules.frequent_itemsets(b, 0.07).collect()}
    assert ("X",) in items and ("X", "Y") in items


@pytest.fixture(scope="module")
def ranked_lists(spark):
    recs = spark.createDataFrame(
        [(1, 1, "a", 3.0), (1, 2, "b", 2.0), (1, 3, "c", 1.0), (2, 1, "x", 1.0),
         (3, 1, "p", 1.0), (5, 1, "a", 1.0)],
        "customer_id bigint, rank int, item_id string, score double")
    truth = spark.createDataFrame(
        [(1, "a"), (1, "c"), (1, "d"), (1, "e"), (2, "x"), (2, "y"), (3, "q"), (4, "z")],
        "customer_id bigint, item_id string")
    return recs, truth


def test_metrics_at_k(ranked_lists):
    recs, truth = ranked_lists
    got = {r.k: r for r in evaluation.metrics_at_multiple_k(recs, truth, [1, 2, 5]).collect()}
    assert got[1].precision == pytest.approx(2 / 3)
    assert got[1].recall == pytest.approx(0.25)
    assert got[1].f1 == pytest.approx(0.355556, rel=1e-5)
    assert got[2].precision == pytest.approx(0.5)
    assert got[2].f1 == pytest.approx(0.333333, rel=1e-5)
    assert got[5].precision == pytest.approx(0.555556, rel=1e-5)
    assert got[5].recall == pytest.approx(1 / 3)
    assert got[5].f1 == pytest.approx(0.412698, rel=1e-5)
    assert {r.num_users for r in got.values()} == {3}


def test_metrics_without_users_are_zero(spark, ranked_lists):
    recs, _ = ranked_lists
    empty = spark.createDataFrame([], "customer_id bigint, item_id string")
    rows = evaluation.metrics_at_multiple_k(recs, empty, [1, 5]).collect()
    assert [(r.precision, r.recall, r.f1, r.num_users) for r in rows] == [(0.0, 0.0, 0.0, 0)] * 2


def test_diversity_and_gini(ranked_lists):
    recs, _ = ranked_lists
    row = evaluation.recommendation_diversity(recs, 10).collect()[0]
    assert (row.distinct_items, row.total_slots) == (5, 6)
    assert row.diversity == pytest.approx(0.833333, rel=1e-5)
    assert row.gini == pytest.approx(0.133333, rel=1e-5)


@pytest.fixture(scope="module")
def plane(spark):
    return spark.createDataFrame(
        [("a", 5, [1.0, 0.0]), ("b", 4, [4.0, 3.0]), ("c", 3, [3.0, 4.0]), ("d", 2, [0.0, 2.0]),
         ("e", 1, [-1.0, 0.0])], "item_id string, freq bigint, vector array<float>")


def test_histogram_bins(spark):
    vals = spark.createDataFrame([("m", float(v)) for v in (0, 1, 2, 5, 10)] +
                                 [("k", 20.0)], "measure string, value double")
    m = [r["count"] for r in equal_width_histogram(vals.filter("measure = 'm'"), 5)
         .orderBy("bin").collect()]
    assert m == [2, 1, 1, 0, 1]
    k = equal_width_histogram(vals.filter("measure = 'k'"), 30).orderBy("bin").collect()
    assert k[0].low == pytest.approx(19.5) and k[-1].high == pytest.approx(20.5)
    assert [r.bin for r in k if r["count"] == 1] == [15]


def test_popularity_lists_skip_owned_items(spark):
    # made-up purchases: items by buyers are A (4), B (3), C (2), D (1), E (1);
    # customer 9 owns every item, customer 8 has no history, None is dropped
    owned_rows = [(1, "A"), (2, "A"), (3, "A"), (4, "A"), (1, "B"), (2, "B"), (3, "B"),
                  (1, "C"), (2, "C"), (1, "D"), (2, "E"), (2, "E")]
    lines = spark.createDataFrame(owned_rows + [(None, "D")], "customer_id long, item_id string")
    popular = popularity.popular_items(lines)
    ranks = {r.item_id: (r.pop_rank, r.buyers) for r in popular.collect()}
    assert ranks == {"A": (1, 4), "B": (2, 3), "C": (3, 2), "D": (4, 1), "E": (5, 1)}

    owned = lines.union(spark.createDataFrame([(9, i) for i in "ABCDE"], lines.schema))
    customers = spark.createDataFrame([(1,), (3,), (8,), (9,), (None,)], "customer_id long")
    got = {}
    for r in popularity.popularity_recommendations(popular, owned, customers, 3).collect():
        got.setdefault(r.customer_id, []).append((r.rank, r.item_id))
    assert {c: sorted(v) for c, v in got.items()} == {
        1: [(1, "E")],
        3: [(1, "C"), (2, "D"), (3, "E")],
        8: [(1, "A"), (2, "B"), (3, "C")],
    }


def test_every_file_of_the_line_table_must_fit_the_schema(spark, tmp_path):
    line = spark.createDataFrame([], INVOICE_LINES)
    folder = str(tmp_path / "invoice_lines.parquet")
    line.write.parquet(folder)
    assert tables.read_table(spark, str(tmp_path), "invoice_lines", check=True).count() == 0
    line.drop("country").write.mode("append").parquet(folder)
    with pytest.raises(tables.SchemaMismatch):
        tables.read_table(spark, str(tmp_path), "invoice_lines", check=True)
