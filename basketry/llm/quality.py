"""Quality scores from a sparse ensemble of readable rules over text statistics.

Shallow trees fitted to labelled texts supply rules (every path from a root is a
conjunction of thresholds), a logistic regression with an L1 penalty weighs
them, and the rules that keep a weight become one Spark column expression.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.frames import materialize
from basketry.llm import words as w
from basketry.llm.rows import add_columns

STATISTICS = ["log_words", "word_bytes", "upper_share", "symbol_share", "digit_share", "bare_symbol_words",
              "same_as_last_word", "distinct_words", "distinct_triples", "words_a_line"]
_UPPER = w.byte_class((0x41, 0x5A))
_ASCII_LETTER = w.byte_class((0x41, 0x5A), (0x61, 0x7A))
_DIGIT = w.byte_class((0x30, 0x39))
_SYMBOL = w.byte_class((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))
_DOUBLES = T.StructType([T.StructField(f"stat_{s}", T.DoubleType()) for s in STATISTICS])

Condition = tuple[str, bool, float]  # statistic, whether it must be above, threshold


@dataclass(frozen=True)
class QualityModel:
    """Weighted rules; each is a conjunction of conditions on statistics."""

    rules: list[tuple[tuple[Condition, ...], float]]
    intercept: float

    def probability(self) -> Column:
        """The score as an expression over the statistics columns."""
        total = reduce(lambda a, b: a + b,
                       (F.when(_holds(rule), F.lit(weight)).otherwise(F.lit(0.0)) for rule, weight in self.rules),
                       F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def _holds(rule: tuple[Condition, ...]) -> Column:
    return reduce(lambda a, b: a & b,
                  ((F.col(f"stat_{s}") > v) if above else (F.col(f"stat_{s}") <= v) for s, above, v in rule))


def _statistics(column: pa.Array) -> list[pa.Array]:
    text = w.texts(column)
    n = len(text.offsets) - 1
    found = w.find_words(text, w.NOT_SPACE)
    hashes = w.hash_spans(text.data, found.starts, found.ends)

    def per_row(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return sums[text.offsets[1:]] - sums[text.offsets[:-1]]

    def distinct_share(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
        first = np.unique(w.mix(values + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)),
                          return_index=True)[1]
        return np.bincount(rows[first], minlength=n) / np.maximum(np.bincount(rows, minlength=n), 1)

    words = np.bincount(found.rows, minlength=n)
    some = np.maximum(words, 1)
    size = np.maximum(np.diff(text.offsets), 1)
    symbols = np.concatenate([[0], np.cumsum(_SYMBOL[text.data])])
    bare = symbols[found.ends] - symbols[found.starts] == found.ends - found.starts
    same = (hashes[1:] == hashes[:-1]) & (found.rows[1:] == found.rows[:-1])
    triples = w.ngram_hashes(hashes, 3)
    inside = found.rows[:len(triples)] == found.rows[2:]
    stats = {
        "log_words": np.log1p(words),
        "word_bytes": np.bincount(found.rows, found.ends - found.starts, n) / some,
        "upper_share": per_row(_UPPER[text.data]) / np.maximum(per_row(_ASCII_LETTER[text.data]), 1),
        "symbol_share": (symbols[text.offsets[1:]] - symbols[text.offsets[:-1]]) / size,
        "digit_share": per_row(_DIGIT[text.data]) / size,
        "bare_symbol_words": np.bincount(found.rows[bare], minlength=n) / some,
        "same_as_last_word": np.bincount(found.rows[1:][same], minlength=n) / some,
        "distinct_words": distinct_share(hashes, found.rows),
        "distinct_triples": distinct_share(triples[inside], found.rows[:len(triples)][inside]),
        "words_a_line": words / (1 + per_row(text.data == 0x0A)),
    }
    return [pa.array(np.asarray(stats[s], dtype=float)) for s in STATISTICS]


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one ``stat_...`` column per statistic of the whole text; a null text counts as empty."""
    return add_columns(docs, text, _DOUBLES, lambda batch: _statistics(batch.column(text)))


def tree_rules(description: str) -> set[tuple[Condition, ...]]:
    """Every path of the trees that Spark prints, as a conjunction with one bound a side."""
    rules, path = set(), []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if not found:
            path = path if "Predict" in line else []
            continue
        depth = len(found[1])
        path = [p for p in path if p[0] < depth] + [(depth, STATISTICS[int(found[2])], found[3] == ">", float(found[4]))]
        bounds: dict[tuple[str, bool], float] = {}
        for _, name, above, value in path:
            bounds[name, above] = (max if above else min)(value, bounds.get((name, above), value))
        rules.add(tuple(sorted((name, above, value) for (name, above), value in bounds.items())))
    return rules


def train(labelled: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.002) -> QualityModel:
    """Fit rules and weights to rows (id, text, label); the caller bounds their number.

    With no rows, or one class only, the model has no rules and scores every
    text with the smoothed share of label 1.
    """
    rows = materialize(with_statistics(labelled).drop("text"))
    total, good = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if good in (0, total):
        share = (good + 1) / (total + 2)
        return QualityModel([], math.log(share / (1 - share)))
    vectors = VectorAssembler(inputCols=_DOUBLES.names, outputCol="features").transform(
        rows.orderBy("id").coalesce(1))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, maxBins=64, subsamplingRate=0.7,
                                    featureSubsetStrategy="onethird", seed=5).fit(vectors)
    rules = sorted(tree_rules(forest.toDebugString))
    held = rows.select("label", *[_holds(r).cast("double").alias(f"r{i}") for i, r in enumerate(rules)])
    held = VectorAssembler(inputCols=held.columns[1:], outputCol="features").transform(held)
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(
        held.select("label", "features"))
    weighed = [(rule, float(x)) for rule, x in zip(rules, lasso.coefficients) if x]
    return QualityModel(weighed, float(lasso.intercept))


def score(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that the whole text is of good quality.

    Null and empty texts are scored by their statistics, which are all 0; an
    existing column ``score`` is replaced.
    """
    return with_statistics(docs, text).withColumn("score", model.probability()).drop(*_DOUBLES.names)
