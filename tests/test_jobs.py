"""Checks on the trained models and end-to-end jobs over the generated tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from basketry.plans import jobs
from basketry.session import new_work_dir
from basketry.sources import tables


def _rmse(df, col):
    return df.agg(F.sqrt(F.avg((F.col(col) - F.col("rating")) ** 2))).collect()[0][0]


def test_item2vec_job_checks(spark, sf001):
    out = new_work_dir(spark, "item2vec-test")
    prep = jobs.prepare(spark, tables.invoice_lines(spark, sf001), out + "/prepared")
    recs, vectors = jobs.run_item2vec_job(spark, prep, out)
    recs = recs.cache()
    assert recs.join(prep.train.select("customer_id", "item_id"),
                     ["customer_id", "item_id"]).count() == 0
    assert recs.join(vectors, "item_id", "left_anti").count() == 0
    lo, hi = recs.agg(F.min("score"), F.max("score")).collect()[0]
    assert -1 - 1e-9 <= lo and hi <= 1 + 1e-9
    vec = {r.item_id: np.array(r.vector, dtype=np.float64) for r in vectors.collect()}
    assert all(len(v) == 100 and np.isfinite(v).all() for v in vec.values())

    def cos(a, b):
        return float(a @ b / (np.linalg.norm(a) * np.linalg.norm(b)))
    pairs = (prep.train.select("invoice_id", "item_id").distinct().alias("a")
             .join(prep.train.select("invoice_id", "item_id").distinct().alias("b"), "invoice_id")
             .filter("a.item_id < b.item_id")
             .groupBy(F.col("a.item_id").alias("x"), F.col("b.item_id").alias("y")).count()
             .orderBy(F.desc("count"), "x", "y").limit(200).collect())
    together = [cos(vec[p.x], vec[p.y]) for p in pairs if p.x in vec and p.y in vec]
    rng = np.random.default_rng(0)
    keys = sorted(vec)
    random_pairs = [cos(vec[keys[i]], vec[keys[j]]) for i, j in
                    rng.integers(0, len(keys), size=(500, 2)) if i != j]
    assert np.mean(together) > np.mean(random_pairs)
    assert math.isfinite(np.mean(together))


def test_test_pair_candidates_give_full_precision(spark, sf001):
    from basketry.operators import evaluation as E
    out = new_work_dir(spark, "mf-test-pairs")
    prep = jobs.prepare(spark, tables.invoice_lines(spark, sf001), out + "/prepared", top_n=None)
    recs = jobs.run_factorization_job(spark, prep, out, rank=5, passes=5,
                                      candidates="test_pairs")
    truth = prep.test.select("customer_id", "item_id").distinct()
    rows = E.metrics_at_multiple_k(recs, truth).collect()
    assert all(r.precision == pytest.approx(1.0) for r in rows if r.num_users > 0)
