"""The tree of common beginnings of conversations, with counts for every node.

A node stands for a sequence of first turns; the conversations that begin so are
its members.  Conversations are dealt to ranges in the order of their turns, so a
node lies whole in one range unless it is a beginning of the path at which a range
starts.  Those nodes are the skeleton, a small tree that every task gets.  Each
task walks its sorted range once: it finishes all other nodes and leaves partial
counts for the skeleton, which are then added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from basketry.functions.frames import materialize
from basketry.llm.mixing import word_count
from basketry.llm.rows import column

# Ranges are cut by the first turns only, which bounds a path that all tasks get to 16 KB.
SKELETON_TURNS = 1000
ENDS_A_ROW = 50_000
ROOT = b""
NUMBERS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


def child_name(parent: bytes, turn: bytes) -> bytes:
    return hashlib.blake2b(parent + turn, digest_size=16).digest()


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Per conversation the hashes and word counts of its turns, in order."""
    role, text = (F.coalesce(column(c), F.lit("")) for c in ("role", "text"))
    name = F.substring(F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)), 1, 16)
    rows = turns.select(column("conv_id").alias("conv_id"),
                        F.struct(column("turn").alias("turn"), name.alias("name"), word_count(text).alias("words")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(column("conv_id").alias("conv_id"), F.lit(None).cast(
            rows.schema["t"].dataType).alias("t")))
    ordered = rows.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return ordered.select("conv_id", F.col("t.name").alias("names"), F.col("t.words").alias("words"))


class _Node:
    """A node that may still get members."""

    def __init__(self, name: bytes, shared: bool, words: int) -> None:
        self.name, self.shared, self.words = name, shared, words
        self.conv_id = None
        self.n_convs = self.n_children = self.n_leaves = self.saved = 0
        self.ends: list = []  # members that have no more turns; those of finished nodes go into the digest
        self.digest = None if shared else hashlib.sha256()
        self.waiting: list[tuple] = []  # finished children, which still need this node's smallest member

    def add(self, conv_id, n_convs: int) -> None:
        self.n_convs += n_convs
        if self.conv_id is None or conv_id < self.conv_id:
            self.conv_id = conv_id


def walk(rows: Iterable[tuple], skeleton: set[bytes]) -> Iterator[tuple]:
    """Nodes of one range of conversations (conv_id, names, words), which are sorted by names and conv_id.

    Yields (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens, ends_sha256, node, parent, words, ends).  ``node``, ``words`` and
    ``ends`` are set for parts of skeleton nodes only, ``parent`` where the parent
    is such a node.
    """
    branch = [_Node(ROOT, ROOT in skeleton, 0)]
    before: list[bytes] | None = None

    def ended(node: _Node, depth: int) -> tuple:
        above = branch[depth - 1].name if depth else None
        row = (node.ends[0], depth, None, 0, 0, 0, 0, None, node.name, above, node.words, ",".join(map(str, node.ends)))
        node.ends = []
        return row

    def close() -> Iterator[tuple]:
        node, depth = branch.pop(), len(branch)
        above = branch[-1] if branch else None
        for row in node.waiting:
            yield row[:2] + (node.conv_id,) + row[3:]
        if above:
            above.add(node.conv_id, node.n_convs)
        if node.shared:
            if node.ends:
                yield ended(node, depth)
            yield (node.conv_id, depth, None, node.n_convs, node.n_children, node.n_leaves, node.saved, None,
                   node.name, above and above.name, node.words, None)
            return
        saved, leaves = node.saved + (node.n_convs - 1) * node.words, node.n_leaves or 1
        above.n_children += 1
        above.n_leaves += leaves
        above.saved += saved
        row = (node.conv_id, depth, None, node.n_convs, node.n_children, leaves, saved, node.digest.hexdigest(), None,
               above.name if above.shared else None, None, None)
        if above.shared:
            yield row
        else:
            above.waiting.append(row)

    for conv_id, names, words in rows:
        common = 0
        for a, b in zip(before or [], names):
            if a != b:
                break
            common += 1
        while len(branch) > common + 1:
            yield from close()
        for name, size in zip(names[common:], words[common:]):
            name = child_name(branch[-1].name, name)
            branch.append(_Node(name, name in skeleton, size))
        before, node = names, branch[-1]
        if node.shared:
            node.ends.append(conv_id)
            if len(node.ends) == ENDS_A_ROW:
                yield ended(node, len(branch) - 1)
        else:
            node.digest.update(f"{',' if node.n_convs else ''}{conv_id}".encode())
        node.add(conv_id, 1)
    while before is not None and branch:
        yield from close()


def _skeleton(placed: DataFrame) -> set[bytes]:
    """The root and all beginnings of the first path of every range."""
    found = {ROOT}
    for row in placed.groupBy("range").agg(F.min("first_turns").alias("names")).collect():
        name = ROOT
        for turn in row.names:
            name = child_name(name, bytes(turn))
            found.add(name)
    return found


def _digests(parts: DataFrame) -> DataFrame:
    """Per skeleton node the digest of its lists of ended conversations, read one behind the other."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            for own, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
                if own != node:
                    if node is not None:
                        yield pa.RecordBatch.from_pydict({"node": [node], "digest": [digest.hexdigest()]})
                    node, digest = own, hashlib.sha256(ends.encode())
                else:
                    digest.update(b"," + ends.encode())
        if node is not None:
            yield pa.RecordBatch.from_pydict({"node": [node], "digest": [digest.hexdigest()]})

    lists = parts.filter("ends is not null").select("node", "conv_id", "ends")
    return (lists.repartition("node").sortWithinPartitions("node", "conv_id").select("node", "ends")
            .mapInArrow(run, "node binary, digest string"))


def _finished_skeleton(parts: DataFrame) -> list[tuple]:
    """The skeleton's nodes (node, conv_id, depth, parent_conv_id, counts, digest), each with its whole subtree."""
    digests = {bytes(r.node): r.digest for r in _digests(parts).collect()}
    summed = parts.groupBy("node", "parent", "depth", "words").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in NUMBERS]).collect()
    nodes = {bytes(r.node): r.asDict() for r in summed}
    for node in sorted(nodes.values(), key=lambda n: -n["depth"]):
        node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
        node["n_leaves"] += node["n_children"] == 0
        above = nodes[bytes(node["parent"])] if node["depth"] else None
        if above:
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
    none = hashlib.sha256().hexdigest()
    return [(name, n["conv_id"], n["depth"], nodes[bytes(n["parent"])]["conv_id"] if n["depth"] else None,
             *[n[c] for c in NUMBERS], digests.get(name, none)) for name, n in nodes.items()]


def build(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row per node of the tree of all conversations' beginnings.

    ``turns`` holds conv_id, turn, role and text.  Turns are ordered by number,
    null first, those of one number in a fixed order; a null role or text is
    empty.  Rows without conv_id are left out.  ``conversations`` may name more
    conversations, which have no turns and end at the root.  Without any
    conversation there is no node.

    The result has ``conv_id``, the node's smallest member; ``depth``, its number
    of turns; ``parent_conv_id``, null for the root; ``n_convs`` members;
    ``n_children``; ``n_leaves``, nodes without children in its subtree, itself
    included; ``saved_tokens``, the words that need not be read again when every
    node of the subtree is read once; and ``ends_sha256``, the digest of the
    ascending ids of members that end here, joined by commas.

    One conversation is one row, and its turns are held as hashes.  The ids that end at
    one node are digested in order, so one task reads them all, in pieces.
    """
    spark = turns.sparkSession
    first = F.slice("names", 1, SKELETON_TURNS)
    tie = F.when(F.size("names") <= SKELETON_TURNS, F.col("conv_id"))
    placed = materialize(_paths(turns, conversations).withColumn("first_turns", first).repartitionByRange("first_turns", tie)
                         .sortWithinPartitions("names", "conv_id").withColumn("range", F.spark_partition_id()))
    skeleton = spark.sparkContext.broadcast(_skeleton(placed))
    id_type = placed.schema["conv_id"].dataType.simpleString()
    schema = (f"conv_id {id_type}, depth long, parent_conv_id {id_type}, n_convs long, n_children long, n_leaves long, "
              "saved_tokens long, ends_sha256 string, node binary, parent binary, words long, ends string")
    arrow = to_arrow_schema(T.StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        found = walk(rows, skeleton.value)
        while some := list(islice(found, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), arrow)], schema=arrow)

    nodes = materialize(placed.select("conv_id", "names", "words").mapInArrow(run, schema))
    columns = ["conv_id", "depth", "parent_conv_id", *NUMBERS, "ends_sha256"]
    shared = spark.createDataFrame(_finished_skeleton(nodes.filter("node is not null")),
                                   f"node binary, {schema.split(', node')[0]}")
    above = F.broadcast(shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("above")))
    rest = nodes.filter("node is null").join(above, "parent", "left").withColumn(
        "parent_conv_id", F.coalesce("above", "parent_conv_id"))
    return rest.select(*columns).union(shared.select(*columns))
