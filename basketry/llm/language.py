"""Language identification by averaged subword embeddings and a linear softmax.

Every three neighbouring bytes of the lower-cased letters are hashed to an
embedding; a text is the mean of its embeddings, and a linear layer with
softmax names the language.  Both are fitted by stochastic gradient descent in
numpy on a bounded sample.  Since everything after the hash is linear, scoring
needs one small table of subword scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.llm import words as w
from basketry.llm.rows import add_columns, column

BUCKET_BITS = 15
UNKNOWN = "und"
_LETTERS_ONLY = np.where(w.LETTERS, np.arange(256), 0x20).astype(np.uint8)


@dataclass(frozen=True)
class LanguageModel:
    """Subword scores (buckets by languages), biases, and the score from which a guess is accepted."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    accept_from: float


def _buckets(text: w.Texts) -> np.ndarray:
    """The bucket of the three bytes that end at each byte; -1 at the first two bytes of a row."""
    data = _LETTERS_ONLY[text.lower().data].astype(np.uint32)
    out = np.full(len(data), -1, dtype=np.int32)
    if len(data) > 2:
        code = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
        out[2:] = (code * np.uint32(2_654_435_761)) >> np.uint32(32 - BUCKET_BITS)
    for k in (0, 1):
        begins = text.offsets[:-1] + k
        out[begins[begins < text.offsets[1:]]] = -1
    return out


def training_rows(docs: DataFrame, usable: Column, limit: int) -> DataFrame:
    """At most ``limit`` texts with a language, in the order of a hash of the id."""
    ids = (docs.filter(usable & column("lang").isNotNull() & column("doc_id").isNotNull())
           .select(column("doc_id").alias("id"), column("lang").alias("lang"))
           .orderBy(F.xxhash64("id"), "id", "lang").limit(limit))
    rows = docs.select(column("doc_id").alias("id"), column("text").alias("text"), column("lang").alias("lang"))
    return rows.join(F.broadcast(ids.distinct()), ["id", "lang"])


def train(labelled: DataFrame, dimensions: int = 12, epochs: int = 6, rate: float = 2.0,
          accuracy: float = 0.99) -> LanguageModel:
    """Fit the model to rows (id, text, lang); the caller bounds their number.

    A fifth of the rows is kept out of the descent.  It sets the temperature of
    the softmax and the lowest score from which guesses reach ``accuracy``.
    """
    def count(batch: pa.RecordBatch) -> list[pa.Array]:
        text = w.texts(batch.column("text"))
        found = _buckets(text)
        out = []
        for a, b in zip(text.offsets, text.offsets[1:]):
            own = found[a:b]
            bucket, times = np.unique(own[own >= 0], return_counts=True)
            out.append(np.stack([bucket, times]).astype(np.int32).tobytes())
        return [pa.array(out, pa.binary())]

    fields = T.StructType([T.StructField("counts", T.BinaryType())])
    rows = add_columns(labelled, "text", fields, count).select("id", "lang", "counts").collect()
    rows = sorted((r for r in rows if len(r.counts)), key=lambda r: (r.id, r.lang))
    languages = sorted({r.lang for r in rows})
    size = len(languages)
    rng = np.random.default_rng(11)
    embed = rng.normal(0, 0.1, (1 << BUCKET_BITS, dimensions)).astype(np.float32)
    layer, bias = np.zeros((dimensions, size), np.float32), np.zeros(size, np.float32)
    texts = [np.frombuffer(r.counts, np.int32).reshape(2, -1) for r in rows]
    target = np.array([languages.index(r.lang) for r in rows], dtype=int)
    kept_out = np.arange(len(rows)) % 5 == 4
    fit = np.flatnonzero(~kept_out)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(fit):
            at, share = texts[i][0], (texts[i][1] / texts[i][1].sum()).astype(np.float32)
            mean = share @ embed[at]
            error = _softmax(mean @ layer + bias)
            error[target[i]] -= 1
            back = layer @ error
            layer -= step * np.outer(mean, error)
            bias -= 0.01 * step * error
            embed[at] -= step * np.sqrt(share)[:, None] * back
    table = embed @ layer
    temperature, accept_from = 1.0, 0.0
    if kept_out.any():
        tried = np.flatnonzero(kept_out)
        logits = np.stack([(texts[i][1] / texts[i][1].sum()) @ table[texts[i][0]] + bias for i in tried])
        loss = {t: -np.log(_softmax(logits / t)[np.arange(len(tried)), target[tried]] + 1e-12).mean()
                for t in (0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0, 5.0)}
        temperature = min(loss, key=loss.get)
        sure = _softmax(logits / temperature)
        best, right = sure.max(axis=1), sure.argmax(axis=1) == target[tried]
        order = np.argsort(-best)
        enough = np.flatnonzero(np.cumsum(right[order]) >= accuracy * np.arange(1, len(tried) + 1))
        accept_from = float(best[order][enough[-1]]) if len(enough) else 1.0
    return LanguageModel(languages, (table / temperature).astype(np.float32), bias / temperature, accept_from)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _has_letter(text: w.Texts) -> np.ndarray:
    """Whether each row holds a letter of any script."""
    ascii_letter = w.LETTERS[text.data] & (text.data < 0x80)
    before = np.concatenate([[0], np.cumsum(ascii_letter)])
    out = before[text.offsets[1:]] > before[text.offsets[:-1]]
    for i in np.flatnonzero(~out & (text.offsets[1:] > text.offsets[:-1])):
        row = text.data[text.offsets[i]:text.offsets[i + 1]].tobytes().decode("utf-8", "replace")
        out[i] = any(c.isalpha() for c in row)
    return out


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, its probability ``score``, and ``accepted``.

    Texts that are null or hold no letter are ``und`` with score 0.  A guess
    below the calibrated score keeps its language but is not ``accepted``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        fitted = shared.value
        whole = w.texts(batch.column(text))
        known = _has_letter(whole) & bool(fitted.languages)
        if not known.any():
            return [pa.array([UNKNOWN] * batch.num_rows), pa.array(np.zeros(batch.num_rows)),
                    pa.array(np.zeros(batch.num_rows, bool))]
        found = _buckets(whole)
        at = np.flatnonzero(found >= 0)
        rows = np.searchsorted(whole.offsets, at, side="right") - 1
        counts = np.bincount(rows, minlength=batch.num_rows)
        logits = np.stack([np.bincount(rows, fitted.table[found[at], k], batch.num_rows)
                           for k in range(len(fitted.languages))], axis=1)
        sure = _softmax(logits / np.maximum(counts, 1)[:, None] + fitted.bias)
        best = sure.argmax(axis=1)
        score = np.where(known, sure.max(axis=1), 0.0)
        names = [fitted.languages[k] if ok else UNKNOWN for k, ok in zip(best, known)]
        return [pa.array(names, pa.string()), pa.array(score), pa.array(known & (score >= fitted.accept_from))]

    fields = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                           T.StructField("accepted", T.BooleanType())])
    return add_columns(docs, text, fields, compute)
