"""Trainers recover structure planted in generated data (fixed seeds)."""

from __future__ import annotations

from threading import Barrier

import numpy as np
import pytest

from basketry.functions.frames import side_by_side


def test_steps_run_side_by_side(spark):
    met = Barrier(3)

    def step(n):
        met.wait(timeout=60)  # breaks unless all three are under way at once
        return spark.range(n).count()

    assert side_by_side(spark, [lambda n=n: step(n) for n in (3, 1, 2)]) == [3, 1, 2]


@pytest.fixture(scope="module")
def blobs(spark):
    rng = np.random.default_rng(11)
    centers = np.array([[10.0, 10.0, 0.0], [-10.0, 5.0, 3.0], [0.0, -12.0, 8.0]])
    rows = []
    for c in range(3):
        for i in range(40):
            v = centers[c] + rng.normal(scale=0.5, size=3)
            rows.append((f"c{c}_{i:02d}", 100 - i, [float(x) for x in v]))
    return spark.createDataFrame(rows, "item_id string, freq bigint, vector array<float>")
