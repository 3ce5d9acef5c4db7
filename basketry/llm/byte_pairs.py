"""Byte-pair encoding and decoding, with all words of a part of the corpus merged together.

The distinct words of a batch of documents lie in one chain of byte tokens.  An
inverted index leads from a merge rank to the places where a pair of neighbours
has it.  Ranks are applied from the lowest up, each at all its places, and only
the neighbours of a merged pair are looked up again.  Words are remembered, so a
word that returns in a later batch is not merged again.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from basketry.llm import words as w
from basketry.llm.rows import add_columns, limit_batches
from basketry.llm.tokens import SPLIT, PieceTable, read_ranks

BATCH_BYTES = 2 << 20
REMEMBERED_WORDS = 250_000
REMEMBERED_PIECES = 750_000
_END = (1 << 32) - 1  # no token: it stands between words
_GONE = _END - 1  # merged into the token before


class _PairRanks(dict):
    """The rank of two tokens' joined bytes, or -1, by ``left << 32 | right``; found once and remembered."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._bytes = {rank: token for token, rank in ranks.items()}

    def __missing__(self, pair: int) -> int:
        left, right = pair >> 32, pair & 0xFFFFFFFF
        joined = self._bytes[left] + self._bytes[right] if left != _END and right != _END else b""
        self[pair] = rank = self._ranks.get(joined, -1)
        return rank


class MergeReplay:
    """Encodes many words at once by the ranks of a vocabulary."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        single = [bytes([b]) for b in range(256)]
        self._first = np.array([ranks[b] for b in single] + [_END])
        self._start = np.full((257, 257), -1)
        self._start[:256, :256] = [[ranks.get(a + b, -1) for b in single] for a in single]
        self._pairs = _PairRanks(ranks)
        self._words: dict[str, bytes] = {}

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as 32-bit numbers.

        In every word the pair of lowest rank merges first, the leftmost of
        equals, whatever order of merges the ranks came from.  Words that are tokens
        themselves stay whole and are left out here.
        """
        ends = np.cumsum([0] + [len(word) + 1 for word in words])
        inside = np.ones(int(ends[-1]) + 1, bool)
        inside[ends] = False  # every word has a place without token in front and behind
        chain = np.full(len(inside), 256)
        chain[inside] = np.frombuffer(b"".join(words), np.uint8)
        ranked = np.append(self._start[chain[:-1], chain[1:]], -1)
        here = np.arange(len(chain))
        # ``wanted`` is the rank of the pair that begins at a place
        token, wanted, before, after = (array("q", values.tobytes()) for values in (self._first[chain], ranked, here - 1, here + 1))

        places = np.flatnonzero(ranked >= 0)
        places = places[np.argsort(ranked[places], kind="stable")]
        waiting, first = np.unique(ranked[places], return_index=True)
        index = dict(zip(waiting.tolist(), (p.tolist() for p in np.split(places, first[1:])))) if len(places) else {}
        waiting, pairs = waiting.tolist(), self._pairs  # ascending ranks are a heap
        while waiting:
            rank = heapq.heappop(waiting)
            places = sorted(index.pop(rank))
            for number, place in enumerate(places):
                if wanted[place] != rank:
                    continue
                gone, previous = after[place], before[place]
                follower = after[place] = after[gone]
                token[place], token[gone], wanted[gone], before[follower] = rank, _GONE, -1, place
                earlier = False
                for changed, found in ((place, pairs[rank << 32 | token[follower]]),
                                       (previous, pairs[token[previous] << 32 | rank])):
                    wanted[changed] = found
                    if found >= 0:
                        earlier |= found < rank
                        if found in index:
                            index[found].append(changed)
                        else:
                            index[found] = [changed]
                            heapq.heappush(waiting, found)
                if earlier and number + 1 < len(places):  # the lower rank goes first
                    index[rank] = places[number + 1:]
                    heapq.heappush(waiting, rank)
                    break

        left = np.array(token, np.uint32)
        left = left[left != _GONE]
        ends = np.flatnonzero(left == _END).tolist()
        ids = left.tobytes()
        return [ids[4 * a + 4:4 * b] for a, b in zip(ends, ends[1:])]

    def encode(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces of text behind each other, and how many each piece has.

        Every match of the split pattern is a word of its own.
        """
        whole, borders = data.tobytes(), [*starts.tolist(), len(data)]
        matches = [SPLITTER.findall(whole[a:b].decode()) for a, b in zip(borders, borders[1:])]
        if len(self._words) > REMEMBERED_WORDS:
            self._words.clear()
        new = {word: word.encode() for found in matches for word in found if word not in self._words}
        for word, own in list(new.items()):
            if own in self._ranks:
                self._words[word] = np.uint32(self._ranks[own]).tobytes()
                del new[word]
        self._words.update(zip(new, self.merge(list(new.values()))))
        coded = [b"".join([self._words[word] for word in found]) for found in matches]
        return np.frombuffer(b"".join(coded), np.uint32), np.array([len(ids) // 4 for ids in coded])


SPLITTER = regex.compile(SPLIT)


@cache
def _table(path: str) -> PieceTable:
    return PieceTable(MergeReplay(read_ranks(path)).encode, remembered=REMEMBERED_PIECES)


@cache
def _token_bytes(path: str) -> tuple[np.ndarray, np.ndarray]:
    """All tokens' bytes behind each other, and where each id begins (one more entry than ids)."""
    ranks = read_ranks(path)
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        sizes[rank] = len(token)
    return (np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), np.uint8), np.concatenate([[0], np.cumsum(sizes)]))


def _binary(data: np.ndarray, ends: np.ndarray, rows: np.ndarray, count: int) -> pa.Array:
    """A binary column of ``count`` rows: the given rows end at these bytes of ``data``, all others are empty."""
    sizes = np.zeros(count, np.int64)
    sizes[rows] = np.diff(ends, prepend=0)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), count, [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def encode(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids``: the token ids of each text as unsigned 32-bit numbers, low byte first.

    Texts are cut by the split pattern that belongs to the vocabulary, without
    special tokens.  A null or empty text has no ids.  A column that is already
    called ``ids`` is replaced.
    """
    limit_batches(docs)
    names = [f"c{i}" for i in range(len(docs.columns))]
    kept = [i for i, name in enumerate(docs.columns) if name.lower() != "ids"]
    at = docs.columns.index(text)
    schema = T.StructType([docs.schema.fields[i] for i in kept] + [T.StructField("ids", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end in w.row_slices(batch.column(at), BATCH_BYTES):
                part = batch.slice(first, end - first)
                ids, rows, ends = _table(ranks_path).encode(part.column(at))
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i in kept] + [_binary(ids.astype("<u4"), 4 * ends, rows, len(part))], schema.names)

    return docs.toDF(*names).mapInArrow(run, schema)


def decode(coded: DataFrame, ranks_path: str, ids: str = "ids") -> DataFrame:
    """``coded`` with ``decoded``: the bytes that the token ids in column ``ids`` stand for; null without ids."""
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        rows = pc.fill_null(batch.column(ids), b"")
        data, starts = _token_bytes(ranks_path)
        numbers = np.frombuffer(b"".join(rows.to_pylist()), "<u4").astype(np.int64)
        sizes = starts[numbers + 1] - starts[numbers]
        ends = np.append(0, np.cumsum(sizes))
        source = np.arange(ends[-1]) + np.repeat(starts[numbers] - ends[:-1], sizes)
        last = np.cumsum(pc.binary_length(rows).to_numpy()) // 4
        found = _binary(data[source], ends[last], np.arange(len(rows)), len(rows))
        return [pc.if_else(batch.column(ids).is_valid(), found, None)]

    return add_columns(coded, ids, T.StructType([T.StructField("decoded", T.BinaryType())]), compute)
