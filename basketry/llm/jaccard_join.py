"""Exact similarity join of documents on word n-grams.

Documents are sets of shingles.  Sets are banded by size, and for each band the
universe of shingles is dealt into segments by hash.  Sets that are similar
enough differ in few shingles, so some segments must agree: each set is indexed
by the contents of its segments or, where that is cheaper, of fewer segments
with every neighbour at one deletion.  A few more segments are cut than needed,
which lets every set leave out its most frequent ones.  What meets in the index
is verified on the whole sets.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.frames import materialize
from basketry.llm import words as w
from basketry.llm.graph import components
from basketry.llm.rows import add_columns, column
from basketry.session import new_work_dir

SPARE = 0.15
COMMON_SHARE = 0.5
PARITY_BITS = 512
PIVOTS = 6
ENTRIES_A_SET = 16
MEETING_COST = 50.0
BLOCK_ENTRIES = 1_000_000
BUCKET_SHINGLES = 3_000_000  # a set has fewer than three entries per shingle, so a bucket holds 72 MB at most on average
_GOLD = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Likeness:
    """Words in a shingle, and the percentage of the union that two sets must share."""

    words: int = 5
    percent: int = 80

    def band(self, size: int) -> int:
        """Bands grow so that similar sets lie in one band or in neighbouring ones."""
        return int(np.searchsorted(_band_starts(self.percent), size, side="right")) - 1

    def largest(self, band: int) -> int:
        return int(_band_starts(self.percent)[band + 1]) - 1


@cache
def _band_starts(percent: int) -> np.ndarray:
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(starts[-1] * 100 // percent + 1)
    return np.array(starts)


@dataclass(frozen=True)
class Segments:
    """How a band's sets are cut: segments, whether neighbours at one deletion are indexed, and how many may be left out."""

    count: int
    deletions: bool
    skip: int


@cache
def allocate(likeness: Likeness, band: int) -> Segments:
    """The cheaper of the two ways to index a band's sets.

    Two similar sets of a band differ in at most ``apart`` shingles.  Exact
    segments therefore need one more than that; a segment that also matches at
    one deletion absorbs two differences.  The cost counts the entries of a set
    and its chance meetings with sets that share common passages.
    """
    largest = likeness.largest(band)
    apart = 2 * largest * (100 - likeness.percent) // (100 + likeness.percent)
    if apart == 0:
        return Segments(0, False, 0)
    spare = int(np.ceil(SPARE * (apart + 1)))
    exact, wide = apart + 1 + spare, apart // 2 + 1
    cost_exact = exact * (1 + MEETING_COST * COMMON_SHARE ** (largest / exact))
    cost_wide = (largest + wide) * (1 + MEETING_COST * COMMON_SHARE ** (largest / wide - 1))
    return Segments(exact, False, spare) if cost_exact <= cost_wide else Segments(wide, True, 0)


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text; a shorter text is one shingle, an empty one none."""
    text = w.texts(texts).lower()
    found = w.find_words(text, w.NOT_SPACE)
    hashes = w.hash_spans(text.data, found.starts, found.ends)
    grams = w.ngram_hashes(hashes, words)
    borders = np.searchsorted(found.rows, np.arange(len(texts) + 1))
    return [np.unique(grams[a:b - words + 1]) if b - a >= words else
            w.ngram_hashes(hashes[a:b], int(b - a)) + np.uint64(b - a) if b > a else hashes[:0]
            for a, b in zip(borders, borders[1:])]


def _content(shingles: np.ndarray) -> np.uint64:
    """A 64-bit name of a set."""
    return w.mix(np.sum(w.mix(shingles + _GOLD), dtype=np.uint64, keepdims=True) + np.uint64(len(shingles)))[0]


def signatures(shingles: np.ndarray, likeness: Likeness, band: int) -> np.ndarray:
    """The index entries of a set among the sets of ``band``."""
    cut = allocate(likeness, band)
    if not cut.count:
        return np.zeros(0, np.uint64)
    segment = ((shingles >> np.uint64(8)) % np.uint64(cut.count)).astype(np.int64)
    values = w.mix(shingles)
    half = np.uint64(32)
    low = np.bincount(segment, (values & np.uint64(0xFFFFFFFF)).astype(float), cut.count).astype(np.uint64)
    sums = low + (np.bincount(segment, (values >> half).astype(float), cut.count).astype(np.uint64) << half)
    place = w.mix(np.arange(cut.count, dtype=np.uint64) + np.uint64(band << 40))
    entries = w.mix(sums + place)
    if cut.deletions:
        entries = np.unique(np.concatenate([entries, w.mix(sums[segment] - values + place[segment])]))
    return entries


def _parity(shingles: np.ndarray) -> np.ndarray:
    """For each of some hash cells, whether the set has an odd number of shingles in it.

    Cells in which two sets differ are fewer than the shingles in which they differ.
    """
    counts = np.bincount((shingles >> np.uint64(40)).astype(np.int64) % PARITY_BITS, minlength=PARITY_BITS)
    return np.packbits(counts.astype(np.uint8) & 1).view(np.int64)


def _may_be_similar(a: str, b: str, likeness: Likeness) -> Column:
    """Whether sizes and parities of two sets leave room for enough common shingles."""
    sizes = F.col(f"{a}.size"), F.col(f"{b}.size")
    apart = reduce(lambda x, y: x + y, (
        F.bit_count(F.col(f"{a}.parity")[k].bitwiseXOR(F.col(f"{b}.parity")[k])) for k in range(PARITY_BITS // 64)))
    return ((100 * F.least(*sizes) >= likeness.percent * F.greatest(*sizes))
            & (apart * (100 + likeness.percent) <= (100 - likeness.percent) * (sizes[0] + sizes[1])))


def _index_rows(docs: DataFrame, likeness: Likeness) -> DataFrame:
    """Per document: the size, name and parity of its set."""
    fields = T.StructType([T.StructField("n_shingles", T.LongType()), T.StructField("set", T.LongType()),
                           T.StructField("parity", T.ArrayType(T.LongType()))])

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        sets = shingle_sets(batch.column("text"), likeness.words)
        return [pa.array([len(s) for s in sets], pa.int64()), _names(sets),
                pa.array([_parity(s) for s in sets], pa.list_(pa.int64()))]

    return add_columns(_texts(docs), "text", fields, compute).drop("text")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(column("doc_id").alias("doc_id"), column("text").alias("text"))


def _names(sets: list[np.ndarray]) -> pa.Array:
    return pa.array(np.array([_content(s) for s in sets], np.uint64).view(np.int64))


_ENTRY = T.StructType([T.StructField("entry", T.LongType()), T.StructField("set", T.LongType()),
                       T.StructField("up", T.IntegerType()), T.StructField("skip", T.IntegerType())])


def _entry_batches(likeness: Likeness, names: list[str], wanted: HashFilter | None = None):
    """A function from batches of texts to batches of their index entries; see ``_entries``."""
    def compute(batches):
        seen = set()
        for batch in batches:
            for first, end in w.row_slices(batch.column("text")):
                sets = {int(_content(s)): s for s in shingle_sets(
                    batch.column("text").slice(first, end - first), likeness.words) if len(s)}
                sets = [s for name, s in sets.items() if name not in seen and not seen.add(name)]
                for up in (0, 1) if sets else ():
                    bands = [likeness.band(len(s)) + up for s in sets]
                    found = [signatures(s, likeness, band) for s, band in zip(sets, bands)]
                    rows = np.repeat(np.arange(len(sets)), [len(f) for f in found])
                    values = np.concatenate(found).view(np.int64)
                    at = np.flatnonzero(wanted(values)) if wanted else slice(None)
                    skip = np.array([allocate(likeness, band).skip for band in bands], np.int32)
                    columns = {"entry": lambda: values[at], "set": lambda: _names(sets).to_numpy()[rows[at]],
                               "up": lambda: np.full(len(values[at]), up, np.int32), "skip": lambda: skip[rows[at]]}
                    yield pa.RecordBatch.from_pydict({n: pa.array(columns[n]()) for n in names})

    return compute


def _entries(docs: DataFrame, likeness: Likeness, wanted: HashFilter) -> DataFrame:
    """The wanted index entries of all documents with an id: their set, how many it may leave out, and whether
    they are for its own band (``up`` 0) or the next.  Equal sets count once in a partition."""
    return _texts(docs).filter("doc_id is not null").select("text").mapInArrow(
        _entry_batches(likeness, _ENTRY.names, wanted), _ENTRY)


def _repeated_entries(docs: DataFrame, likeness: Likeness, buckets: int) -> DataFrame:
    """Rows (entry) for index entries that occur more than once.

    Nearly all entries occur once, so they travel as blocks of sorted numbers, dealt
    to ``buckets`` by range, instead of one row each.  A block holds an entry twice
    at most, however many sets have it.
    """
    entries = _entry_batches(likeness, ["entry"])

    def pack(batches):
        found, held = [], 0

        def blocks() -> pa.RecordBatch:
            values = np.sort(np.concatenate(found))
            values = values[np.append([True, True], values[2:] != values[:-2])[:len(values)]]
            bucket = (values >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            cuts = np.flatnonzero(np.diff(bucket)) + 1
            return pa.RecordBatch.from_pydict({"bucket": pa.array(bucket[np.append(0, cuts)].astype(np.int32)),
                                               "block": pa.array([b.tobytes() for b in np.split(values, cuts)], pa.binary())})

        for batch in entries(batches):
            if len(batch):
                found.append(batch.column(0).to_numpy().view(np.uint64))
                held += len(batch)
            if held > BLOCK_ENTRIES:
                yield blocks()
                found, held = [], 0
        if found:
            yield blocks()

    def repeated(batches):
        blocks = [np.frombuffer(block.as_buffer(), np.uint64) for batch in batches for block in batch.column(0)]
        values = np.sort(np.concatenate(blocks)) if blocks else np.zeros(0, np.uint64)
        values = np.unique(values[1:][values[1:] == values[:-1]]).view(np.int64)
        for start in range(0, len(values), BLOCK_ENTRIES):
            yield pa.RecordBatch.from_arrays([pa.array(values[start:start + BLOCK_ENTRIES])], ["entry"])

    packed = _texts(docs).filter("doc_id is not null").select("text").mapInArrow(pack, "bucket int, block binary")
    return packed.repartitionById(buckets, F.col("bucket")).select("block").mapInArrow(repeated, "entry long")


class HashFilter:
    """A bitmap of hashed values, of at most 16 MB, that tells which rows can have a partner.

    It only saves moving rows: what passes is still joined exactly, and a filter
    that fills up lets everything pass.
    """

    def __init__(self, values: DataFrame, name: str, expected: int) -> None:
        self._size = min(27, max(16, (8 * expected).bit_length()))
        place = F.shiftrightunsigned(F.col(name), 64 - self._size) + 1  # buckets count from 1
        parts = values.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
        bits = np.zeros((1 << self._size) // 8, dtype=np.uint8)
        for part in parts:
            piece = np.frombuffer(part.bits, np.uint8)
            bits[(part.bucket - 1) * len(piece):][:len(piece)] = piece
        self._bits = values.sparkSession.sparkContext.broadcast(bits)

    def __call__(self, values: np.ndarray) -> np.ndarray:
        place = values.view(np.uint64) >> np.uint64(64 - self._size)
        return self._bits.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1


def _stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder, so later steps read only the columns they need."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _shared_entries(docs: DataFrame, likeness: Likeness, documents: int, shingles: int) -> DataFrame:
    """Rows (entry, set) for entries that different sets have in common, without those a set may leave out.

    All sets order their entries by how common they are, so two similar sets,
    which have more entries in common than either leaves out, keep the rarest.
    """
    repeated = _repeated_entries(docs, likeness, 1 + shingles // BUCKET_SHINGLES)
    own = _entries(docs, likeness, HashFilter(repeated, "entry", ENTRIES_A_SET * documents))
    # Of two similar sets, the larger one is in its own band, so entries of smaller ones only are not needed.
    met = own.groupBy("entry").agg(F.count("*").alias("sets"), F.min("up").alias("lowest"), F.min("set").alias("a"),
                                   F.max("set").alias("b")).filter("a <> b and lowest = 0").select("entry", "sets")
    common_first = W.partitionBy("set", "up").orderBy(F.desc("sets"), "entry")
    return (own.join(met, "entry").distinct().withColumn("place", F.row_number().over(common_first))
            .filter("place > skip").select("entry", "set").distinct())


def _whole_sets(docs: DataFrame, index: DataFrame, wanted: DataFrame, likeness: Likeness) -> DataFrame:
    """Rows (set, shingles) for the wanted sets, each from the document with the smallest id."""
    holders = index.groupBy("set").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"))
    holders = materialize(holders.join(wanted, "set").withColumn("id_hash", F.xxhash64("doc_id")))
    may_hold = HashFilter(holders, "id_hash", holders.count())
    schema = T.StructType([T.StructField("doc_id", index.schema["doc_id"].dataType), T.StructField("set", T.LongType()),
                           T.StructField("shingles", T.BinaryType())])

    def cut(batches):
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(batch.column("id_hash").to_numpy())))
            for first, end in w.row_slices(batch.column("text")):
                part = batch.slice(first, end - first)
                sets = shingle_sets(part.column("text"), likeness.words)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), _names(sets), pa.array([s.tobytes() for s in sets], pa.binary())], schema.names)

    rows = _texts(docs).withColumn("id_hash", F.xxhash64("doc_id")).mapInArrow(cut, schema)
    return (rows.join(holders.select("doc_id", "set"), ["doc_id", "set"])
            .dropDuplicates(["set"]).select("set", "shingles"))


def _verified(pairs: DataFrame, traits: DataFrame, sets: DataFrame, likeness: Likeness) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough; those whose traits rule it out move no sets."""
    likely = (pairs.join(traits.alias("x"), F.col("a") == F.col("x.set")).join(traits.alias("y"), F.col("b") == F.col("y.set"))
              .filter(_may_be_similar("x", "y", likeness)).select("a", "b"))
    both = (likely.join(sets.select(F.col("set").alias("a"), F.col("shingles").alias("left")), "a")
            .join(sets.select(F.col("set").alias("b"), F.col("shingles").alias("right")), "b"))

    def compare(batches):
        for batch in batches:
            similar = np.zeros(batch.num_rows, dtype=bool)
            for i, (x, y) in enumerate(zip(batch.column("left"), batch.column("right"))):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                place = np.minimum(np.searchsorted(y, x), len(y) - 1)
                common = int(np.count_nonzero(y[place] == x))
                similar[i] = 100 * common >= likeness.percent * (len(x) + len(y) - common)
            yield batch.select(["a", "b"]).filter(pa.array(similar))

    return both.select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")


def _still_apart(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows (entry, set, component) of entries under which sets of different groups meet."""
    placed = entries.select("entry", "set").join(groups, F.col("set") == F.col("node"), "left").select(
        "entry", "set", F.coalesce("component", "set").alias("component"))
    mixed = placed.groupBy("entry").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x <> y")
    return materialize(placed.join(mixed.select("entry"), "entry"))


def set_names(docs: DataFrame, likeness: Likeness = Likeness()) -> DataFrame:
    """``docs`` with ``set``, the name of each text's set of shingles."""
    return add_columns(docs, "text", T.StructType([T.StructField("set", T.LongType())]),
                       lambda batch: [_names(shingle_sets(batch.column("text"), likeness.words))])


def link(docs: DataFrame, likeness: Likeness = Likeness()) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id): the size of each document's set and its group; see ``link_sets``."""
    return link_sets(docs, likeness).drop("set", "group")


def link_sets(docs: DataFrame, likeness: Likeness = Likeness()) -> DataFrame:
    """Rows (doc_id, set, group, n_shingles, component_id): the name and size of each document's set and its group.

    Groups are connected by similarity; ``component_id`` is the smallest id in
    one and ``group`` names it also where ids repeat.  Null and empty texts have
    no shingles and are alone, equal texts are always together, and a row without
    id has no group.  ``docs`` is read four times.

    Copies must not all meet each other.  First every set meets the smallest and
    the largest set under each of its entries, then, while it is in another group,
    a few more; that joins nearly all groups however large they are.  Last, every
    two sets under one entry that are still in different groups meet.
    """
    index = _stored(_index_rows(docs, likeness), "set-index")
    usable = index.filter("n_shingles > 0 and doc_id is not null")
    documents, shingles = usable.agg(F.count("*"), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    entries = materialize(_shared_entries(docs, likeness, documents, shingles))
    wanted = entries.select("set").distinct()
    sets = _stored(_whole_sets(docs, usable, wanted, likeness), "whole-sets")
    traits = materialize(usable.select("set", F.col("n_shingles").alias("size"), "parity").join(wanted, "set")
                         .dropDuplicates(["set"]))

    def verified(meetings: DataFrame) -> DataFrame:
        pairs = meetings.select("set", F.explode("others").alias("other")).filter("set <> other").select(
            F.least("set", "other").alias("a"), F.greatest("set", "other").alias("b")).distinct()
        return _verified(pairs, traits, sets, likeness)

    ends = entries.groupBy("entry").agg(F.min("set").alias("low"), F.max("set").alias("high")).filter("low <> high")
    groups = components(verified(entries.join(ends, "entry").select("set", F.array("low", "high").alias("others"))))

    apart = _still_apart(entries, groups)
    few = apart.groupBy("entry").agg(F.array(*[
        F.min_by(F.struct("set", "component"), F.xxhash64("set", F.lit(k))) for k in range(PIVOTS)]).alias("few"))
    few = apart.join(few, "entry").select("set", F.transform(
        F.filter("few", lambda x: x["component"] != F.col("component")), lambda x: x["set"]).alias("others"))
    groups = components(groups.toDF("a", "b").union(verified(few)))  # a group is a star of links, so few steps remain

    apart = materialize(_still_apart(apart, groups).join(traits, "set"))
    rest = apart.alias("a").join(apart.alias("b"), (F.col("a.entry") == F.col("b.entry")) & (F.col("a.set") < F.col("b.set"))
                                 & (F.col("a.component") != F.col("b.component")) & _may_be_similar("a", "b", likeness))
    rest = rest.select(F.col("a.set").alias("a"), F.col("b.set").alias("b")).distinct()
    groups = components(groups.toDF("a", "b").union(_verified(rest, traits, sets, likeness)))

    grouped = index.join(groups, index["set"] == groups["node"], "left").select(
        "doc_id", "set", "n_shingles", F.coalesce("component", "set").alias("group"))
    smallest = grouped.filter("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("smallest"))
    return (grouped.join(smallest, "group", "left").select(
        "doc_id", "set", "group", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.when(
            F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id"))).alias("component_id")))
