"""Words and their hashes for whole Arrow text columns, computed with numpy.

A column's texts lie one behind the other in one byte buffer.  Word borders are
found on that buffer at once, and every word gets a 64-bit hash from running
sums, so no text is cut into Python strings.  UTF-8 keeps ASCII bytes out of
longer characters, which makes ASCII word rules exact on bytes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_BYTE_CODES = np.random.default_rng(20_011).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is true for bytes in the given inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


NOT_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))
LETTERS_DIGITS = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
LETTERS = byte_class((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


class Texts(NamedTuple):
    """All texts of a column: their bytes, and where each row begins (one more entry than rows)."""

    data: np.ndarray
    offsets: np.ndarray

    def lower(self) -> Texts:
        """The texts with A-Z in lower case."""
        return Texts(_LOWER[self.data], self.offsets)


class Words(NamedTuple):
    """Borders of all words in the byte buffer and the row each belongs to, in text order."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def texts(column: pa.Array) -> Texts:
    """The bytes of a string column; a null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return Texts(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return Texts(data, offsets - offsets[0])


def find_words(text: Texts, is_word: np.ndarray) -> Words:
    """Maximal runs of bytes for which ``is_word`` is true, never across rows."""
    n = len(text.data)
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = is_word[text.data]
    border = inside[1:] != inside[:-1]
    cuts = text.offsets[(text.offsets > 0) & (text.offsets < n)]
    cuts = np.unique(cuts[inside[cuts] & inside[cuts + 1]])
    edges = np.flatnonzero(border)
    if len(cuts):
        edges = np.sort(np.concatenate([edges, cuts, cuts]))
    starts, ends = edges[::2], edges[1::2]
    return Words(starts, ends, np.searchsorted(text.offsets, starts, side="right") - 1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, extended on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            def table(base: int) -> np.ndarray:
                factors = np.full(n, base & _MASK, dtype=np.uint64)
                factors[0] = 1
                return np.multiply.accumulate(factors)
            self.up, self.down = table(_BASE), table(pow(_BASE, -1, 1 << 64))
        return self.up, self.down


_POWERS = _Powers()


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes; spans are in ascending order of start and of end."""
    out = np.zeros(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        first = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, first + BLOCK_BYTES, side="right")))
        size = int(ends[j - 1] - first)
        up, down = _POWERS.upto(max(size + 1, BLOCK_BYTES + 1))
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[data[first:first + size]] * up[:size], out=sums[1:])
        at = starts[i:j] - first
        out[i:j] = (sums[ends[i:j] - first] - sums[at]) * down[at]
        i = j
    return mix(out)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` hashes that follow each other, in order (also across rows)."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(count, dtype=np.uint64)
    for k in range(n):
        out = out * np.uint64(_BASE) + hashes[k:k + count]
    return mix(out)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct values in ascending order, where each appears first, and which of them each value is."""
    coded = pa.array(values).dictionary_encode()
    found, inverse = coded.dictionary.to_numpy(), coded.indices.to_numpy()
    first = np.flatnonzero(np.diff(np.maximum.accumulate(inverse), prepend=-1))
    order = np.argsort(found)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return found[order], first[order], place[inverse]


def row_slices(column: pa.Array, size: int = BLOCK_BYTES):
    """Ranges of rows whose texts hold about ``size`` bytes, or one longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    row = 0
    while row < len(ends):
        before = ends[row - 1] if row else 0
        end = max(row + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield row, end
        row = end
