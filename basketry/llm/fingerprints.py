"""Document fingerprints that add up: a multiset hash over paragraphs.

Every paragraph is hashed to a wide vector, and a document's fingerprint is the
sum of its paragraphs' vectors, each entry modulo a power of two.  So the order
of paragraphs does not matter, and a paragraph can be put in or taken out by
adding or subtracting its vector.  Some entries hold strong hashes of whole
paragraphs and tell equality; the others count hashed phrases with random signs,
so the distance of two fingerprints estimates how much of two texts differs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from basketry.llm import words as w
from basketry.llm.rows import add_columns

STRONG = 3  # 64-bit entries: number of paragraphs, and two independent hashes
PHRASES = 64  # 16-bit entries
_NOT_BREAK = ~w.byte_class((0x0A, 0x0A))


def _vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    text = w.texts(column)
    n = len(text.offsets) - 1
    strong = np.zeros((n, STRONG), dtype=np.uint64)
    parts = w.find_words(text, _NOT_BREAK)
    breaks = np.concatenate([[0], np.cumsum(text.data == 0x0A)])
    strong[:, 0] = breaks[text.offsets[1:]] - breaks[text.offsets[:-1]] + (np.diff(text.offsets) > 0)
    for k, data in ((1, text.data), (2, text.data ^ np.uint8(0x5A))):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(w.hash_spans(data, parts.starts, parts.ends))])
        borders = np.searchsorted(parts.rows, np.arange(n + 1))
        strong[:, k] = sums[borders[1:]] - sums[borders[:-1]]
    found = w.find_words(text, w.NOT_SPACE)
    hashes = w.hash_spans(text.data, found.starts, found.ends)
    following = np.zeros_like(hashes)
    near = (found.rows[1:] == found.rows[:-1]) & (breaks[found.starts[1:]] == breaks[found.starts[:-1]])
    following[:-1][near] = hashes[1:][near]
    phrase = w.mix(hashes * np.uint64(3) + following)
    entry = found.rows * PHRASES + (phrase >> np.uint64(58)).astype(np.int64)
    sign = (phrase & np.uint64(1)).astype(np.float64) * 2 - 1
    counts = np.bincount(entry, sign, n * PHRASES).astype(np.int64).astype(np.uint16)
    return strong, counts.reshape(n, PHRASES)


def _to_text(strong: np.ndarray, phrases: np.ndarray) -> list[str]:
    both = np.concatenate([strong.astype("<u8").view(np.uint8).reshape(len(strong), -1),
                           phrases.astype("<u2").view(np.uint8).reshape(len(strong), -1)], axis=1)
    return [row.tobytes().hex() for row in both]


def _from_text(values: list[str]) -> tuple[np.ndarray, np.ndarray]:
    both = np.frombuffer(bytes.fromhex("".join(values)), np.uint8).reshape(len(values), -1)
    cut = STRONG * 8
    return (np.ascontiguousarray(both[:, :cut]).view("<u8"), np.ascontiguousarray(both[:, cut:]).view("<u2"))


def fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint", **more: str) -> DataFrame:
    """``docs`` with the fingerprint of the whole text in column ``name``, as hexadecimal digits.

    ``more`` names further fingerprints and the text columns they are of.  A null
    counts as an empty text, whose fingerprint is all zeros.
    """
    columns = {name: text} | more
    fields = T.StructType([T.StructField(n, T.StringType()) for n in columns])
    return add_columns(docs, text, fields, lambda batch: [
        pa.array(_to_text(*_vectors(batch.column(c)))) for c in columns.values()])


def insert(fingerprint: str, paragraphs: str) -> str:
    """The fingerprint after the paragraphs with the second fingerprint are added."""
    (a, b), (c, d) = _from_text([fingerprint]), _from_text([paragraphs])
    return _to_text(a + c, b + d)[0]


def remove(fingerprint: str, paragraphs: str) -> str:
    """The fingerprint after the paragraphs with the second fingerprint are taken out."""
    (a, b), (c, d) = _from_text([fingerprint]), _from_text([paragraphs])
    return _to_text(a - c, b - d)[0]


def likeness(docs: DataFrame, left: str, **others: str) -> DataFrame:
    """``docs`` with the estimated share (0 to 1) of phrases that fingerprints have in common with that in ``left``.

    ``others`` names the new columns and the fingerprint columns compared.
    Equal fingerprints have likeness 1; a null fingerprint has likeness 0.
    """
    fields = T.StructType([T.StructField(n, T.DoubleType()) for n in others])
    return add_columns(docs, left, fields, lambda batch: [
        pa.array(_likeness(batch.column(left).to_pylist(), batch.column(c).to_pylist())) for c in others.values()])


def _likeness(a: list[str | None], b: list[str | None]) -> np.ndarray:
    out = np.zeros(len(a))
    at = [i for i, (x, y) in enumerate(zip(a, b)) if x is not None and y is not None]
    if at:
        (strong_a, a), (strong_b, b) = _from_text([a[i] for i in at]), _from_text([b[i] for i in at])

        def length(v: np.ndarray) -> np.ndarray:
            return (v.view("<i2").astype(float) ** 2).sum(axis=1)

        share = np.clip(1 - length(a - b) / np.maximum(length(a) + length(b), 1), 0, 1)
        out[at] = np.where((strong_a == strong_b).all(axis=1), 1.0, share)
    return out
