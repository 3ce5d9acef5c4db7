"""Finding and removing benchmark passages in documents.

Benchmark items are cut into windows of consecutive normalised words.  The
windows' hashes are broadcast in blocks of bounded size, every document's own
windows are looked up in them, and each hit is verified on the words themselves.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.frames import materialize
from basketry.llm import words as w
from basketry.llm.rows import add_columns, column

WINDOW = 10
BLOCK_BYTES = 16_000_000  # of benchmark text, held by every Python worker as some 80 MB
_FILTER_BITS = 22

_HITS = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("hit_spans", T.ArrayType(T.StructType([
        T.StructField("first", T.IntegerType()), T.StructField("end", T.IntegerType())]))),
    T.StructField("items", T.ArrayType(T.StringType())),
])


class Windows:
    """The windows of some benchmark items: their hashes in order, by length, and where in the items each begins.

    The items' words are kept once.  That takes less than 14 bytes for each byte of text, usually about 5.
    """

    def __init__(self, names: pa.Array, texts: pa.Array, window: int) -> None:
        self.names = names
        self.text = w.texts(texts).lower()
        found = w.find_words(self.text, w.LETTERS_DIGITS)
        hashes = w.hash_spans(self.text.data, found.starts, found.ends)
        sizes = np.minimum(np.bincount(found.rows, minlength=len(names)), window)
        self.places: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size in np.unique(sizes[sizes > 0]).tolist():
            grams = w.ngram_hashes(hashes, size)
            rows = found.rows[:len(grams)]
            firsts = np.flatnonzero((sizes[rows] == size) & (rows == found.rows[size - 1:]))
            firsts = firsts[np.argsort(grams[firsts])]
            self.places[size] = grams[firsts], firsts.astype(np.uint32)
        self.found = w.Words(*[x.astype(np.uint32) for x in found])

    def _items_with(self, words: bytes, firsts: np.ndarray, size: int) -> set[str]:
        return {self.names[int(self.found.rows[k])].as_py() for k in firsts.tolist()
                if window_text(self.text, self.found, k, size) == words}

    def scan(self, text: w.Texts, found: w.Words, hashes: np.ndarray, covered: np.ndarray,
             items: dict[int, set[str]]) -> None:
        """Mark words inside a window as ``covered`` and add the items met in each row."""
        for size, (known, firsts) in self.places.items():
            grams = w.ngram_hashes(hashes, size)
            maybe = np.zeros(1 << _FILTER_BITS, dtype=bool)
            maybe[known >> np.uint64(64 - _FILTER_BITS)] = True
            at = np.flatnonzero(maybe[grams >> np.uint64(64 - _FILTER_BITS)])
            at = at[found.rows[at] == found.rows[at + size - 1]]
            low, high = (np.searchsorted(known, grams[at], side) for side in ("left", "right"))
            met: dict[bytes, set[str]] = {}
            for k, a, b in zip(at[low < high], low[low < high], high[low < high]):
                words = window_text(text, found, k, size)
                if words not in met:
                    met[words] = self._items_with(words, firsts[a:b], size)
                if met[words]:
                    covered[k:k + size] = True
                    items[int(found.rows[k])] |= met[words]


def window_text(text: w.Texts, found: w.Words, first: int, size: int) -> bytes:
    """The words of one window joined by blanks."""
    return b" ".join(text.data[a:b].tobytes()
                     for a, b in zip(found.starts[first:first + size], found.ends[first:first + size]))


def _blocks(benchmark: DataFrame, window: int, block_bytes: int) -> Iterator[Windows]:
    """Windows of all items, a bounded amount of benchmark text at a time."""
    rows = benchmark.select(column("item_id").cast("string").alias("item"), column("text").alias("text")).filter(
        "item is not null and text is not null").distinct()
    size = rows.agg(F.sum(F.octet_length("item") + F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    for k in range(blocks):
        part = rows.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).toArrow().combine_chunks()
        yield Windows(*[pa.concat_arrays(part.column(c).chunks or [pa.array([], pa.string())]) for c in ("item", "text")], window)


def find_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW,
              block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_spans`` and ``items``.

    Spans count words: first one, and the one after the last.  An item shorter
    than a window is one window; items without id, text or words match nothing.
    Null and empty documents have no words and no hits.
    """
    docs = docs.drop(*[c for c in docs.columns if c.lower() in {f.lower() for f in _HITS.names}])
    for number, windows in enumerate(_blocks(benchmark, window, block_bytes)):
        shared = docs.sparkSession.sparkContext.broadcast(windows)
        earlier = number > 0

        def compute(batch: pa.RecordBatch, shared=shared, earlier=earlier) -> list[pa.Array]:
            n = batch.num_rows
            lower = w.texts(batch.column(text)).lower()
            found = w.find_words(lower, w.LETTERS_DIGITS)
            hashes = w.hash_spans(lower.data, found.starts, found.ends)
            begins = np.searchsorted(found.rows, np.arange(n + 1))
            covered, items = np.zeros(len(hashes), dtype=bool), defaultdict(set)
            if earlier:
                for i, (spans, names) in enumerate(zip(batch.column("hit_spans").to_pylist(),
                                                       batch.column("items").to_pylist())):
                    items[i] |= set(names)
                    for s in spans:
                        covered[begins[i] + s["first"]:begins[i] + s["end"]] = True
            shared.value.scan(lower, found, hashes, covered, items)
            firsts, ends, owners = _runs(covered, found.rows)
            spans = pa.StructArray.from_arrays(
                [pa.array((x - begins[owners]).astype(np.int32)) for x in (firsts, ends)], ["first", "end"])
            cuts = pa.array(np.searchsorted(owners, np.arange(n + 1)).astype(np.int32))
            return [pa.array(np.diff(begins)), pa.ListArray.from_arrays(cuts, spans),
                    pa.array([sorted(items.get(i, ())) for i in range(n)], pa.list_(pa.string()))]

        docs = materialize(docs) if earlier else docs
        docs = add_columns(docs, text, _HITS, compute)
    return docs


def _runs(covered: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and row of every run of covered words."""
    if not len(covered):
        return (np.zeros(0, np.int64),) * 3
    new_row = np.concatenate([[True], rows[1:] != rows[:-1]])
    before = np.concatenate([[False], covered[:-1]])
    after = np.concatenate([covered[1:], [False]])
    firsts = np.flatnonzero(covered & (~before | new_row))
    ends = np.flatnonzero(covered & (~after | np.concatenate([new_row[1:], [True]]))) + 1
    return firsts, ends, rows[firsts]


def hit_words(spans: Column) -> Column:
    """How many words the spans hold."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["first"])


def remove_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW,
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` without the benchmark passages in their texts.

    Each passage is replaced by a line break, again until no window is left.
    Documents of which no word remains are removed; those that held no word
    before stay.
    """
    for number, windows in enumerate(_blocks(benchmark, window, block_bytes)):
        shared = docs.sparkSession.sparkContext.broadcast(windows)

        def compute(batch: pa.RecordBatch, shared=shared) -> list[pa.Array]:
            clean = batch.column(text).cast(pa.string())
            changed: dict[int, bytes | None] = {}
            todo, left = clean, np.arange(batch.num_rows)
            while len(left):
                raw = w.texts(todo)
                lower = raw.lower()
                found = w.find_words(lower, w.LETTERS_DIGITS)
                covered = np.zeros(len(found.starts), dtype=bool)
                shared.value.scan(lower, found, w.hash_spans(lower.data, found.starts, found.ends), covered,
                                  defaultdict(set))
                firsts, ends, owners = _runs(covered, found.rows)
                hit = np.unique(owners)
                again = []
                for i in hit:
                    own, at, parts = owners == i, int(raw.offsets[i]), []
                    for a, b in zip(firsts[own], ends[own]):
                        parts.append(raw.data[at:found.starts[a]].tobytes())
                        at = int(found.ends[b - 1])
                    parts.append(raw.data[at:raw.offsets[i + 1]].tobytes())
                    rest = b"\n".join(parts)
                    kept = np.count_nonzero((found.rows == i) & ~covered)
                    changed[int(left[i])] = rest if kept else None
                    if kept:
                        again.append((int(left[i]), rest))
                left = np.array([i for i, _ in again], dtype=int)
                todo = pa.array([t.decode("utf-8", "replace") for _, t in again], pa.string())
            values = clean.to_pylist() if changed else None
            for i, t in changed.items():
                values[i] = None if t is None else t.decode("utf-8", "replace")
            emptied = np.zeros(batch.num_rows, dtype=bool)
            emptied[[i for i, t in changed.items() if t is None]] = True
            return [clean if values is None else pa.array(values, pa.string()), pa.array(emptied)]

        columns = docs.columns
        fields = T.StructType([T.StructField(text, T.StringType()), T.StructField("_emptied", T.BooleanType())])
        docs = materialize(docs) if number else docs
        docs = add_columns(docs, text, fields, compute).filter("not _emptied").select(*map(column, columns))
    return docs
