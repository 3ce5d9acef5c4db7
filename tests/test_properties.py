"""Laws and error bounds checked on the generated tables."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.operators import cleaning, split
from basketry.plans import clustering as cq
from basketry.plans import common, evaluation, factors, profiling, similarity
from basketry.sources import tables


def test_user_split_takes_exact_counts(spark, sf001):
    clean = common.clean(spark, sf001)
    out = split.user_split(clean)
    per = out.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("split") == "test").alias("t")).collect()
    for r in per:
        want = math.ceil(0.2 * r.n - 1e-9) if r.n >= 5 else 0
        assert r.t == want, r
    assert out.count() == clean.count()
    assert out.select("line_no").distinct().count() == clean.count()


def test_approximate_counts_within_five_percent(spark, sf001):
    approx = profiling.approx_dataset_overview(spark, sf001).collect()[0]
    raw = tables.invoice_lines(spark, sf001)
    exact = raw.agg(F.count_distinct("customer_id").alias("customers"),
                    F.count_distinct("item_id").alias("items"),
                    F.count_distinct("invoice_id").alias("invoices"),
                    F.count(F.lit(1)).alias("lines")).collect()[0]
    assert approx.lines == exact.lines
    for c in ("customers", "items", "invoices"):
        assert abs(approx[c] - exact[c]) <= 0.05 * exact[c]


def test_approximate_quantiles_rank_error(spark, sf001):
    from basketry.operators import profile
    sizes = np.sort(np.array([r["items"] for r in profile.products_per_invoice(
        common.clean(spark, sf001)).collect()]))
    n = len(sizes)
    for r in profiling.approx_basket_size_quantiles(spark, sf001).collect():
        lo = np.searchsorted(sizes, r.value, "left")
        hi = np.searchsorted(sizes, r.value, "right")
        target = r.p * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_recall_does_not_fall_with_k(spark, sf001):
    rows = evaluation.metrics_at_multiple_k(spark, sf001).orderBy("k").collect()
    recalls = [r.recall for r in rows]
    assert [r.k for r in rows] == [1, 5, 10, 15, 20]
    assert all(a <= b + 1e-12 for a, b in zip(recalls, recalls[1:]))


def test_estimates_stay_in_scale(spark, sf001):
    pred = factors.mf_predict(spark, sf001)
    stats = factors.rating_stats(spark, sf001).collect()[0]
    lo, hi = pred.agg(F.min("estimate"), F.max("estimate")).collect()[0]
    assert stats["min"] <= lo and hi <= stats["max"]


def test_unseen_suggestions_skip_train_items(spark, sf001):
    recs = factors.mf_recommend_unseen(spark, sf001)
    train, _ = common.train_and_test(spark, sf001)
    clash = recs.join(train.select("customer_id", "item_id"), ["customer_id", "item_id"])
    assert clash.count() == 0
    assert recs.groupBy("customer_id").count().filter("count > 10").count() == 0


def test_embedding_quality_rows(spark, sf001):
    rows = similarity.embedding_quality(spark, sf001).collect()
    items = [r for r in rows if r.item_id is not None]
    overall = [r for r in rows if r.item_id is None]
    assert len(items) == 10 and len(overall) == 1
    assert overall[0].mean_score == pytest.approx(np.mean([r.mean_score for r in items]))


def test_clusters_are_a_local_optimum(spark, sf001):
    clusters = cq.product_clusters(spark, sf001).toPandas()
    vec = {r.item_id: np.array(r.vector, dtype=np.float64)
           for r in cq.top_item_vectors(spark, sf001).collect()}
    assert clusters["cluster"].nunique() == 10
    x = np.array([vec[i] for i in clusters["item_id"]])
    labels = clusters["cluster"].to_numpy()
    means = np.array([x[labels == c].mean(axis=0) for c in range(10)])
    d = ((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), labels]
    assert (own <= d.min(axis=1) + 1e-6).all()


def test_model_round_trip(spark, sf001):
    back = cq.item2vec_model_round_trip(spark, sf001)
    stored = tables.item_vectors(spark, sf001)
    assert back.drop("vocabulary").exceptAll(stored).count() == 0
    assert back.count() == stored.count()
    assert {r.vocabulary for r in back.select("vocabulary").distinct().collect()} == \
        {stored.count()}


def test_product_map_labels(spark, sf001):
    out = cq.product_map(spark, sf001).collect()
    labelled = [r for r in out if r.label is not None]
    assert len(labelled) == min(30, len(out))
    assert all(len(r.label) <= 33 for r in labelled)


def test_clean_result_ignores_partitioning(spark, sf001):
    raw = tables.invoice_lines(spark, sf001)
    a = cleaning.clean_lines(raw)
    b = cleaning.clean_lines(raw.repartition(7, "item_id"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
