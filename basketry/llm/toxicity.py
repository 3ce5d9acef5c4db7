"""Toxicity scores from a sparse linear model over hashed words, word pairs and skip-grams.

The model is a logistic regression fitted by FTRL-proximal: every coordinate has
its own learning rate, and the L1 term keeps most weights at exactly zero, so
the fitted model is a short list of hashed features that is cheap to broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from basketry.llm import words as w
from basketry.llm.rows import add_columns

FEATURE_BITS = 20
STEM_BYTES = 4


@dataclass(frozen=True)
class ToxicityModel:
    """Indices and weights of the features that are not zero, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all rows: (feature, row), repeats included.

    Features are words, their first letters (so inflected forms share weight),
    pairs of neighbours, and pairs with one word between them.
    """
    text = w.texts(column).lower()
    found = w.find_words(text, w.LETTERS_DIGITS)
    whole = w.hash_spans(text.data, found.starts, found.ends)
    stems = w.hash_spans(text.data, found.starts, np.minimum(found.ends, found.starts + STEM_BYTES))
    parts, rows = [whole, w.mix(stems + np.uint64(1))], [found.rows, found.rows]
    for gap in (1, 2):
        near = found.rows[gap:] == found.rows[:-gap]
        pair = w.mix(whole[:-gap] * np.uint64(2 * gap + 1) + whole[gap:])
        parts.append(pair[near])
        rows.append(found.rows[gap:][near])
    hashed = np.concatenate(parts) >> np.uint64(64 - FEATURE_BITS)
    return hashed.astype(np.int64), np.concatenate(rows)


def _distinct(features: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.unique((rows << FEATURE_BITS) | features)
    return keys & ((1 << FEATURE_BITS) - 1), keys >> FEATURE_BITS


def fit(texts: list[np.ndarray], labels: list[int], epochs: int = 8, alpha: float = 1.0, beta: float = 1.0,
        l1: float = 4.0, l2: float = 0.1) -> ToxicityModel:
    """Learn from the distinct features of some texts, one text at a time."""
    z, n = np.zeros(1 << FEATURE_BITS), np.zeros(1 << FEATURE_BITS)
    bias, bias_n = 0.0, 1.0

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2), 0.0)

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(texts)):
            at = texts[i]
            zi, ni = z[at], n[at]
            weight = weights(zi, ni)
            error = _sigmoid(bias + weight.sum()) - labels[i]
            z[at] = zi + error - (np.sqrt(ni + error * error) - np.sqrt(ni)) / alpha * weight
            n[at] = ni + error * error
            bias_n += error * error
            bias -= alpha * error / np.sqrt(bias_n)
    weight = weights(z, n)
    used = np.flatnonzero(weight)
    return ToxicityModel(used.astype(np.int32), weight[used].astype(np.float32), float(bias))


def train(labelled: DataFrame, **settings: float) -> ToxicityModel:
    """Fit the model to rows (id, text, label); the caller bounds their number.

    Texts are turned into features on the executors; the driver receives the
    distinct features of the sampled rows.  Without rows the model is empty and
    scores every text 0.5.
    """
    def features(batch: pa.RecordBatch) -> list[pa.Array]:
        found, rows = _distinct(*_features(batch.column("text")))
        borders = np.searchsorted(rows, np.arange(batch.num_rows + 1))
        return [pa.array([found[a:b].astype(np.int32).tobytes() for a, b in zip(borders, borders[1:])],
                         pa.binary())]

    fields = T.StructType([T.StructField("features", T.BinaryType())])
    rows = add_columns(labelled, "text", fields, features).select("id", "label", "features").collect()
    rows.sort(key=lambda r: (r.id, r.features))
    return fit([np.frombuffer(r.features, np.int32) for r in rows], [r.label for r in rows], **settings)


def _sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35, 35)))


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that the whole text is toxic.

    Null and empty texts get the score of the intercept alone; equal texts get
    equal scores; an existing column ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        fitted = shared.value
        weights = np.zeros(1 << FEATURE_BITS, dtype=np.float32)
        weights[fitted.features] = fitted.weights
        features, rows = _features(batch.column(text))
        known = weights[features] != 0
        features, rows = _distinct(features[known], rows[known])
        total = np.bincount(rows, weights[features], minlength=batch.num_rows)
        return [pa.array(_sigmoid(total + fitted.intercept), pa.float64())]

    return add_columns(docs, text, T.StructType([T.StructField("score", T.DoubleType())]), compute)
