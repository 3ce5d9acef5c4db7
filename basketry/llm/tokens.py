"""Token ids of whole Arrow text columns, with every distinct piece encoded once and remembered."""

from __future__ import annotations

import base64
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.fs

from basketry.llm import words as w

SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A blank in front of one of these bytes always begins a new match of SPLIT.
BEGINS_PIECE = w.byte_class((0x21, 0x7E), (0xC3, 0xDF), (0xE4, 0xEE))


def read_ranks(path: str) -> dict[bytes, int]:
    """The byte strings of a rank file (base64 text and rank on each line) and their ranks, which are their ids."""
    files, path = pyarrow.fs.FileSystem.from_uri(path)
    with files.open_input_stream(path) as file:
        lines = file.read().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line)}


class PieceTable:
    """Cuts texts at blanks that always begin a token and looks the pieces up; ``code`` encodes those not yet met.

    It takes the bytes of all pieces behind each other and where each begins, and
    gives their ids in the same way and how many each piece has.
    """

    def __init__(self, code: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]], id_type: type = np.uint32,
                 remembered: int = 1_500_000) -> None:
        self._code = code
        self._id_type = id_type
        self._remembered = remembered
        self._forget()

    def _forget(self) -> None:
        self._known = np.zeros(0, np.uint64)
        self._first = np.zeros(0, np.int64)
        self._size = np.zeros(0, np.int64)
        self._pool = np.zeros(0, self._id_type)

    def _learn(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        if len(self._known) > self._remembered:
            self._forget()
        lengths = ends - starts
        before = np.cumsum(lengths) - lengths
        ids, sizes = self._code(data[np.arange(lengths.sum()) + np.repeat(starts - before, lengths)], before)
        first = len(self._pool) + np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)
        self._pool = np.concatenate([self._pool, ids.astype(self._id_type)])
        known = np.concatenate([self._known, hashes])
        order = np.argsort(known)
        self._known = known[order]
        self._first = np.concatenate([self._first, first])[order]
        self._size = np.concatenate([self._size, sizes])[order]

    def _cut(self, text: w.Texts) -> tuple[np.ndarray, np.ndarray]:
        """Where the pieces begin, and the rows that are not empty."""
        data = text.data
        begins = np.zeros(len(data), dtype=bool)
        begins[:-1] = (data[:-1] == 0x20) & BEGINS_PIECE[data[1:]]
        rows = np.flatnonzero(np.diff(text.offsets))
        begins[text.offsets[rows]] = True
        cuts = text.offsets[rows[1:]] - 1
        begins[cuts] &= np.isin(cuts, text.offsets[rows])
        return np.flatnonzero(begins), rows

    def _places(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray,
                at: np.ndarray) -> np.ndarray:
        """Where the table holds each of the distinct ``hashes``, whose pieces are found ``at`` these places."""
        place = np.minimum(np.searchsorted(self._known, hashes), max(len(self._known) - 1, 0))
        new = self._known[place] != hashes if len(self._known) else np.ones(len(hashes), bool)
        if new.any():
            if len(self._known) > self._remembered:
                new[:] = True
            self._learn(hashes[new], data, starts[at[new]], ends[at[new]])
            place = np.searchsorted(self._known, hashes)
        return place

    def count(self, texts: pa.Array) -> int:
        """How many ids all texts have."""
        text = w.texts(texts)
        if not len(text.data):
            return 0
        starts, _ = self._cut(text)
        ends = np.append(starts[1:], len(text.data))
        hashes, at, inverse = w.distinct(w.hash_spans(text.data, starts, ends))
        place = self._places(text.data, starts, ends, hashes, at)
        return int((self._size[place] * np.bincount(inverse)).sum())

    def encode(self, texts: pa.Array, separator: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all texts that are not empty, each followed by the separator, if there is one; the rows of
        these texts; where the ids of each end."""
        text = w.texts(texts)
        data = text.data
        if not len(data):
            return np.zeros(0, self._id_type), np.zeros(0, np.int64), np.zeros(0, np.int64)
        starts, rows = self._cut(text)
        ends = np.append(starts[1:], len(data))
        hashes, at, inverse = w.distinct(w.hash_spans(data, starts, ends))
        place = self._places(data, starts, ends, hashes, at)
        sizes, first = self._size[place][inverse], self._first[place][inverse]
        last = np.searchsorted(starts, text.offsets[rows + 1]) - 1  # the last piece of each text
        room = sizes.copy()
        room[last] += separator is not None
        out_ends = np.cumsum(room)
        out = np.full(out_ends[-1], separator or 0, dtype=self._id_type)
        source = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        out[np.repeat(out_ends - room, sizes) + source] = self._pool[np.repeat(first, sizes) + source]
        return out, rows, out_ends[last]
