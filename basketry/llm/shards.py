"""Training sequences as binary shards in a shuffled order that is fixed by a key.

Texts become token ids, joined by a separator and cut into records of equal
length.  A keyed Feistel permutation with cycle-walking gives every record a slot
in the training order; slots are dealt to shards by range and written one behind
the other.  Reading the shards in order is reading in training order, and the
place of any step is a multiplication away.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from basketry.llm import words as w
from basketry.llm.rows import column
from basketry.llm.tokens import BEGINS_PIECE, SPLIT, PieceTable, read_ranks
from basketry.session import new_work_dir

RECORD_TOKENS = 2048
SHARD_RECORDS = 4096


@dataclass(frozen=True)
class Vocabulary:
    """A byte-pair vocabulary: the path of its rank file, and the free id that separates texts."""

    path: str
    separator: int = 50_256


class Tokenizer:
    """Encodes whole columns by the vocabulary, with its separator behind every text."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._coder = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=read_ranks(vocabulary.path), special_tokens={})
        self._lengths = np.zeros(self._coder.n_vocab, np.int64)
        for token in range(self._coder.n_vocab):
            self._lengths[token] = len(self._coder.decode_single_token_bytes(token))
        self._table = PieceTable(self._code, np.uint16)
        self._separator = vocabulary.separator

    def _code(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, and how many each has.

        A blank in front of a word always begins a token, so pieces that begin
        so are encoded as one text; the others come one by one.
        """
        lengths = np.diff(starts, append=len(data))
        leads = (data[starts] == 0x20) & (lengths > 1) & BEGINS_PIECE[data[np.minimum(starts + 1, len(data) - 1)]]
        whole = data[np.repeat(leads, lengths)].tobytes().decode()
        joined = np.array(self._coder.encode_ordinary(whole), np.int64)
        single = [self._coder.encode_ordinary(data[a:a + n].tobytes().decode())
                  for a, n in zip(starts[~leads], lengths[~leads])]
        sizes = np.zeros(len(starts), np.int64)
        upto = np.searchsorted(np.cumsum(self._lengths[joined]), np.cumsum(lengths[leads]), side="right")
        sizes[leads], sizes[~leads] = np.diff(upto, prepend=0), [len(ids) for ids in single]
        ids, is_joined = np.zeros(sizes.sum(), np.int64), np.repeat(leads, sizes)
        ids[is_joined], ids[~is_joined] = joined, [i for ids in single for i in ids]
        return ids, sizes

    def count(self, texts: pa.Array) -> int:
        """The ids of all texts and their separators, counted without being built."""
        return self._table.count(texts) + pc.sum(pc.greater(pc.binary_length(texts), 0), min_count=0).as_py()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all texts that are not empty, each followed by the separator; their rows; where each ends."""
        return self._table.encode(texts, self._separator)


@cache
def _tokenizer(vocabulary: Vocabulary) -> Tokenizer:
    return Tokenizer(vocabulary)


def permute(positions: np.ndarray, count: int, key: int) -> np.ndarray:
    """The slot of each position: a keyed one-to-one mapping of 0..count-1 onto itself.

    Four Feistel steps shuffle the next power of four; values outside the range
    are shuffled again until they fall inside.
    """
    half = np.uint64(max(1, (max(count - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    slots = positions.astype(np.uint64)
    todo = np.arange(len(slots))
    while len(todo):
        left, right = slots[todo] >> half, slots[todo] & mask
        for step in range(4):
            turned = w.mix(w.mix(right + np.uint64((key * 4 + step) % (1 << 63))) + np.uint64(0x9E3779B97F4A7C15))
            left, right = right, left ^ (turned >> np.uint64(32)) & mask
        slots[todo] = (left << half) | right
        todo = todo[slots[todo] >= count]
    return slots.astype(np.int64)


def _encoded(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary):
    """Ids of about a megabyte of texts at a time, with the id of each document and where it ends."""
    tokenizer = _tokenizer(vocabulary)
    for batch in batches:
        for first, end in w.row_slices(batch.column("text")):
            part = batch.slice(first, end - first)
            ids, rows, ends = tokenizer.encode(part.column("text"))
            yield ids, part.column("doc_id").take(pa.array(rows)).to_pylist(), ends


def _records(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, size: int):
    """Records of ``size`` ids, the last one filled up with separators, and the documents in each."""
    ids, docs, ends = np.zeros(0, np.uint16), [], np.zeros(0, np.int64)
    for more_ids, more_docs, more_ends in _encoded(batches, vocabulary):
        ends = np.concatenate([ends, more_ends + len(ids)])
        ids, docs = np.concatenate([ids, more_ids]), docs + more_docs
        done = len(ids) // size * size
        for start in range(0, done, size):
            a, b = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, start + size)
            yield ids[start:start + size], docs[a:b + 1]
        kept = np.searchsorted(ends, done, side="right")
        ids, docs, ends = ids[done:], docs[kept:], ends[kept:] - done
    if len(ids):
        yield np.concatenate([ids, np.full(size - len(ids), vocabulary.separator, np.uint16)]), docs


def write_shards(docs: DataFrame, vocabulary: Vocabulary, folder: str | None = None, key: int = 0,
                 record_tokens: int = RECORD_TOKENS, shard_records: int = SHARD_RECORDS) -> DataFrame:
    """Write ``docs`` (doc_id, text) as shards and return the index of their records.

    The index has a row per record: ``slot`` in training order, ``shard`` file,
    byte ``start`` in it, and ``doc_ids`` in the record.  Ids are two bytes each,
    low byte first.  Null and empty texts add nothing; no text, no shards.

    ``docs`` is read twice, first to count records, and must give the same rows
    in the same order both times, as a stored table does; otherwise the job fails.
    Shards are written under a temporary name and moved, so a repeated task
    leaves the same files.
    """
    folder = re.sub(r"^file:/+", "file:///", folder or new_work_dir(docs.sparkSession, "shards"))
    rows = docs.select(column("doc_id").alias("doc_id"), column("text").alias("text"))

    def count(batches):
        tokenizer = _tokenizer(vocabulary)
        tokens = sum(tokenizer.count(batch.column("text").slice(first, end - first))
                     for batch in batches for first, end in w.row_slices(batch.column("text")))
        yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                                          "records": pa.array([-(-tokens // record_tokens)], pa.int64())})

    counts = dict(rows.mapInArrow(count, "part int, records long").collect())
    total, before = 0, {}
    for part in sorted(counts):
        before[part], total = total, total + counts[part]

    id_type = rows.schema["doc_id"].dataType
    names = ["slot", "shard", "ids", "doc_ids"]
    owner_type = pa.list_(to_arrow_type(id_type))

    def place(batches):
        part = TaskContext.get().partitionId()
        position, ids, owners = before[part], [], []

        def block() -> pa.RecordBatch:
            slots = permute(np.arange(position - len(ids), position), total, key)
            return pa.RecordBatch.from_arrays(
                [pa.array(slots), pa.array((slots // shard_records).astype(np.int32)), pa.array(ids, pa.binary()),
                 pa.array(owners, owner_type)], names)

        for record, inside in _records(batches, vocabulary, record_tokens):
            ids.append(record.astype("<u2").tobytes())
            owners.append(inside)
            position += 1
            if len(ids) == 512:
                yield block()
                ids, owners = [], []
        if ids:
            yield block()
        if position != before[part] + counts[part]:
            raise RuntimeError("the documents changed between two readings; store them as a table first")

    def write(batches):
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        files.create_dir(root)
        shard, out, temporary = None, None, ""

        def finish():
            out.close()
            files.move(temporary, f"{root}/shard-{shard:06d}.bin")

        for batch in batches:
            shards = batch.column("shard").to_pylist()
            for own, ids in zip(shards, batch.column("ids")):
                if own != shard:
                    if out:
                        finish()
                    shard, temporary = own, f"{root}/.{own:06d}-{uuid.uuid4().hex}"
                    out = files.open_output_stream(temporary)
                out.write(ids.as_buffer())
            slots = batch.column("slot").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch.column("slot"), batch.column("shard"),
                 pa.array(slots % shard_records * (2 * record_tokens)), batch.column("doc_ids")],
                ["slot", "shard", "start", "doc_ids"])
        if out:
            finish()

    owned = f"doc_ids array<{id_type.simpleString()}>"
    index = f"slot long, shard int, start long, {owned}"
    if not total:
        return docs.sparkSession.createDataFrame([], index)
    placed = rows.mapInArrow(place, f"slot long, shard int, ids binary, {owned}")
    shards = -(-total // shard_records)
    written = placed.repartitionById(shards, F.col("shard")).sortWithinPartitions("slot").mapInArrow(write, index)
    written.write.parquet(f"{folder}/index")
    return docs.sparkSession.read.schema(index).parquet(f"{folder}/index")
