"""Exact quantiles by range narrowing agree with numpy's linear interpolation,
also when the search needs many narrowing steps."""

from __future__ import annotations

import numpy as np
import pytest

from basketry.functions.quantiles import exact_quantiles

PROBS = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]


def _values(spark, groups):
    rows = [(g, v) for g, vals in groups.items() for v in vals]
    return spark.createDataFrame(rows, "column string, value double")


@pytest.mark.parametrize("buckets, direct", [(2, 1), (4, 3), (1024, 4096)])
def test_matches_numpy(spark, buckets, direct):
    rng = np.random.default_rng(7)
    groups = {
        # made-up values: heavy repeats, a wide spread, negatives and zero signs
        "repeats": [float(x) for x in rng.integers(0, 5, 300)],
        "spread": [float(x) for x in rng.lognormal(3, 4, 500)],
        "signed": [-3.5, -0.0, 0.0, 2.25, -1e9, 1e9, 7.0, 7.0],
        "single": [42.0],
        "pair": [1.0, 2.0],
    }
    rows = _values(spark, groups).union(
        spark.createDataFrame([("repeats", None), ("empty", None)], "column string, value double"))
    got = exact_quantiles(rows, PROBS, buckets=buckets, direct=direct)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        want = np.quantile(np.array(vals), PROBS, method="linear")
        assert np.allclose(got[g], want, rtol=1e-12, atol=0), g
