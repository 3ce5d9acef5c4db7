"""Ranked search for the words of a query over an index of whole documents.

The index is a table of segments, each with the word lists of some megabytes of
text.  For every two of the most frequent words it also stores how much they add
to a score at most where they meet in one document, which is less than the sum of
what each adds at most.  A search combines these bounds: words that together
cannot lift a document into the results find no documents of their own, and a
segment in which no word can is not scored at all.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from basketry.llm import words as w
from basketry.llm.rows import column, limit_batches
from basketry.session import new_work_dir

SEGMENT_BYTES = 8 << 20
PAIRED_WORDS = 48  # every two of the most frequent words have a common bound
QUERY_WORDS = 1_000_000  # words of queries that all tasks get at once, 8 bytes each
_LISTS = pa.schema([("doc_ids", pa.list_(pa.int64())), *[(c, pa.binary()) for c in ("sizes", "words", "ends", "docs", "times")],
                    ("common", pa.list_(pa.struct([("word", pa.int64()), ("docs", pa.int64())])))])
_SEGMENT = pa.schema([*list(_LISTS)[:-1], ("pairs", pa.binary())])
# A segment is megabytes in one row.  By default a writer holds a hundred rows before it looks at their size, and a
# reader takes in whole row groups, so files are cut after every few segments.
_FEW_ROWS = {"parquet.block.size": str(2 * SEGMENT_BYTES), "parquet.page.size.row.check.min": "1",
             "parquet.page.size.row.check.max": "1", "parquet.enable.dictionary": "false"}


@dataclass(frozen=True)
class Index:
    """A stored index: its folder, the documents that have words, all their words, and the paired words."""

    folder: str
    documents: int
    total: int
    paired: tuple[int, ...]


def _hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of all texts, and its row."""
    text = w.texts(texts).lower()
    found = w.find_words(text, w.LETTERS_DIGITS)
    return w.hash_spans(text.data, found.starts, found.ends), found.rows


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word lists of about ``SEGMENT_BYTES`` of text: the documents of each word in order, and its occurrences there."""
    for batch in batches:
        for first, end in w.row_slices(batch.column(1), SEGMENT_BYTES):
            hashes, rows = _hashes(batch.column(1).slice(first, end - first))
            count = end - first
            words, _, word = w.distinct(hashes)
            entries, times = np.unique(word * count + rows, return_counts=True)
            ends = np.searchsorted(entries, np.arange(1, len(words) + 1) * count)
            docs = np.diff(ends, prepend=0)
            top = np.argsort(-docs, kind="stable")[:2 * PAIRED_WORDS]
            yield pa.RecordBatch.from_pydict({
                "doc_ids": [batch.column(0).slice(first, count).to_pylist()],
                "sizes": [np.bincount(rows, minlength=count).astype("<u4").tobytes()], "words": [words.tobytes()],
                "ends": [ends.astype("<u4").tobytes()], "docs": [(entries % count).astype("<u4").tobytes()],
                "times": [times.astype("<u4").tobytes()],
                "common": [[{"word": int(a), "docs": int(b)} for a, b in zip(words[top].view(np.int64), docs[top])]]},
                schema=_LISTS)


class _Segment:
    """One stored segment, with what each of its documents adds to the divisor of an impact."""

    def __init__(self, row: dict, index: Index) -> None:
        sizes = np.frombuffer(row["sizes"], "<u4").astype(np.int64)
        self.count = len(sizes)
        self._length = 8 * (10 + 90 * sizes * index.documents // index.total)
        self._words = np.frombuffer(row["words"], np.uint64)
        self._ends = np.append(0, np.frombuffer(row["ends"], "<u4").astype(np.int64))
        self._docs, self._times = (np.frombuffer(row[c], "<u4") for c in ("docs", "times"))

    def places(self, words: np.ndarray) -> np.ndarray:
        """Where the segment lists each word, or -1."""
        if not len(self._words):
            return np.full(len(words), -1)
        place = np.minimum(np.searchsorted(self._words, words), len(self._words) - 1)
        return np.where(self._words[place] == words, place, -1)

    def impacts(self, place: int, weight: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents of a word in order, and what it adds to the score of each."""
        part = slice(self._ends[place], self._ends[place + 1])
        docs, times = self._docs[part], self._times[part].astype(np.int64)
        return docs, weight * (1_000_000_000 * times // (1000 * times + self._length[docs]))


def _weights(documents: int, frequencies: np.ndarray) -> np.ndarray:
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in frequencies], np.int64)


def _frequencies(segments: DataFrame, words: np.ndarray) -> np.ndarray:
    """In how many documents each of the distinct ``words`` stands."""
    wanted = segments.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(wanted.value), np.int64)
        for batch in batches:
            for own, ends in zip(batch.column(0), batch.column(1)):
                own = np.frombuffer(own.as_buffer(), np.uint64)
                docs = np.diff(np.frombuffer(ends.as_buffer(), "<u4").astype(np.int64), prepend=0)
                if len(own):
                    place = np.minimum(np.searchsorted(own, wanted.value), len(own) - 1)
                    found += np.where(own[place] == wanted.value, docs[place], 0)
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"word": pa.array(at), "docs": pa.array(found[at])})

    total = np.zeros(len(words), np.int64)
    for row in segments.select("words", "ends").mapInArrow(count, "word long, docs long").groupBy("word").agg(
            F.sum("docs").alias("docs")).collect():
        total[row.word] = row.docs
    return total


def build_index(docs: DataFrame, folder: str | None = None) -> Index:
    """Index every word of ``docs`` (doc_id, text) in ``folder``, by default a new one below the shared folder.

    Words are runs of letters, digits and all characters beyond ASCII; only A to Z
    are lower-cased.  A null text has no words.  Rows without doc_id are left out.
    """
    spark = docs.sparkSession
    folder = folder or new_work_dir(spark, "word-index")
    limit_batches(docs)
    rows = docs.select(column("doc_id").cast("long").alias("doc_id"), column("text").alias("text")).filter("doc_id is not null")
    rows.mapInArrow(_segments, from_arrow_schema(_LISTS)).write.options(**_FEW_ROWS).parquet(os.path.join(folder, "lists"))
    lists = spark.read.schema(from_arrow_schema(_LISTS)).parquet(os.path.join(folder, "lists"))

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            each = [np.frombuffer(s.as_buffer(), "<u4").astype(np.int64) for s in batch.column(0)]
            yield pa.RecordBatch.from_pydict({"documents": pa.array([np.count_nonzero(s) for s in each], pa.int64()),
                                              "total": pa.array([s.sum() for s in each], pa.int64())})

    documents, total = lists.select("sizes").mapInArrow(sizes, "documents long, total long").agg(
        F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()
    common = (lists.select(F.inline("common")).groupBy("word").agg(F.sum("docs").alias("docs"))
              .orderBy(F.desc("docs"), "word").limit(PAIRED_WORDS).collect())
    index = Index(folder, documents, total, tuple(sorted(row.word for row in common)))
    words = np.array(index.paired, np.int64).view(np.uint64)
    weights = _weights(documents, _frequencies(lists, words))

    def bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                segment = _Segment(row, index)
                impact = np.zeros((len(words), segment.count), np.int64)
                for own, place, weight in zip(impact, segment.places(words), weights):
                    if place >= 0:
                        docs, values = segment.impacts(place, weight)
                        own[docs] = values
                found.append(np.array([np.where((one > 0) & (impact > 0), one + impact, 0).max(axis=1, initial=0)
                                       for one in impact]).astype("<i8").tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())], schema=_SEGMENT)

    lists.drop("common").mapInArrow(bounds, from_arrow_schema(_SEGMENT)).write.options(**_FEW_ROWS).parquet(os.path.join(folder, "segments"))
    return index


def _query_words(queries: DataFrame) -> DataFrame:
    """Rows (item_id, word), each once."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, rows = _hashes(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(hashes.view(np.int64))],
                                             ["item_id", "word"])

    rows = queries.select(column("item_id").alias("item_id"), column("text").alias("text")).filter("item_id is not null")
    return rows.mapInArrow(cut, f"item_id {rows.schema['item_id'].dataType.simpleString()}, word long").distinct()


class _Search:
    """The best documents of every query among the segments of one task."""

    def __init__(self, index: Index, words: np.ndarray, weights: np.ndarray, queries: list[np.ndarray], k: int) -> None:
        self._index, self._words, self._weights, self._queries, self._k = index, words, weights, queries, k
        paired = {word: i for i, word in enumerate(index.paired)}
        self._paired = [paired.get(word, -1) for word in words.view(np.int64).tolist()]
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]

    def _bounds(self, words: list[int], most: list[int], pairs: np.ndarray) -> list[int]:
        """What the first 0, 1, 2, ... words can add to a score together: each alone, or with the one before."""
        bounds = [0]
        for i, word in enumerate(words):
            bound = bounds[-1] + most[word]
            one, other = self._paired[words[i - 1]], self._paired[word]
            if i and one >= 0 and other >= 0:
                bound = min(bound, bounds[-2] + max(int(pairs[one, other]), most[words[i - 1]], most[word]))
            bounds.append(bound)
        return bounds

    def add(self, row: dict) -> None:
        segment = _Segment(row, self._index)
        pairs = np.frombuffer(row["pairs"], "<i8").reshape(len(self._index.paired), -1)
        ids = np.array(row["doc_ids"], np.int64)
        found = {i: segment.impacts(place, self._weights[i])
                 for i, place in enumerate(segment.places(self._words).tolist()) if place >= 0}
        most = {i: int(values.max()) for i, (_, values) in found.items()}
        for number, query in enumerate(self._queries):
            best, best_ids = self.best[number]
            least = max(1, int(best[-1])) if len(best) == self._k else 1
            words = sorted((i for i in query if i in found), key=most.get)
            bounds = self._bounds(words, most, pairs)
            weak = sum(bound < least for bound in bounds) - 1  # these words alone lift no document into the results
            if weak == len(words):
                continue
            scores = np.zeros(segment.count, np.int64)
            for i in words[weak:]:
                docs, values = found[i]
                scores[docs] += values
            docs = np.flatnonzero((scores > 0) & (scores + bounds[weak] >= least))
            for position in reversed(range(weak)):
                own, values = found[words[position]]
                place = np.minimum(np.searchsorted(own, docs), len(own) - 1)
                scores[docs] += np.where(own[place] == docs, values[place], 0)
                docs = docs[scores[docs] + bounds[position] >= least]
            scores, docs = np.concatenate([best, scores[docs]]), np.concatenate([best_ids, ids[docs]])
            order = np.lexsort((docs, -scores))[:self._k]
            self.best[number] = scores[order], docs[order]


def search(spark: SparkSession, index: Index, queries: DataFrame, k: int = 10) -> DataFrame:
    """Rows (item_id, rank, doc_id, score): the ``k`` best documents with a score above 0 for each query.

    ``queries`` holds item_id and text; all texts of one id are one query, and each
    of its words counts once.  Ids without text or words, and rows without id, find
    nothing.  Equal scores rank by ascending doc_id.  Queries are searched in
    blocks of about ``QUERY_WORDS`` words, and one query is never cut.

    With N documents that have words, L words in them all, n words in a document
    and df documents that hold a word, a word found tf times adds
    ``w * (10**9 * tf // (1000 * tf + 8 * m))``, where w is
    ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` and m is ``10 + 90 * n * N // L``.
    """
    words = _query_words(queries)
    id_type = words.schema["item_id"].dataType.simpleString()
    segments = spark.read.parquet(os.path.join(index.folder, "segments"))
    limit_batches(segments)
    blocks = -(-words.count() // QUERY_WORDS)
    found = spark.createDataFrame([], f"item_id {id_type}, doc_id long, score long")
    for block in range(blocks):
        rows = words.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id").toArrow()
        items, starts = np.unique(rows.column("item_id").combine_chunks().dictionary_encode().indices, return_index=True)
        names = rows.column("item_id").combine_chunks().take(pa.array(starts))
        distinct, query = np.unique(rows.column("word").to_numpy().view(np.uint64), return_inverse=True)
        weights = _weights(index.documents, _frequencies(segments, distinct))
        shared = spark.sparkContext.broadcast((distinct, weights, np.split(query, starts[1:]), names))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            distinct, weights, block_queries, names = shared.value
            task = _Search(index, distinct, weights, [q.tolist() for q in block_queries], k)
            for batch in batches:
                for row in batch.to_pylist():
                    task.add(row)
            for number, (scores, ids) in enumerate(task.best):
                yield pa.RecordBatch.from_arrays([names.take(pa.array([number] * len(ids), pa.int64())), pa.array(ids),
                                                  pa.array(scores)], ["item_id", "doc_id", "score"])

        found = found.union(segments.mapInArrow(run, found.schema))
    best_first = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")
