"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words.  Whole copies of all its documents
are certain; for the rest, documents are ranked by their random odds divided by
their inclusion odds and taken in that order until the target is reached.  A
document's chance of inclusion grows with its size, in powers of two.  The
random number is a hash of the document id, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from basketry.functions.frames import materialize
from basketry.llm.rows import column

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
RANK_CELLS = 1 << 16
BROADCAST_SOURCES = 200_000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = TOTAL_SHARE,
                   most: int = MOST_COPIES) -> DataFrame:
    """Per source its size and target; ``sizes`` holds rows (source, size).

    Sources in code-point order, null last, weigh ``weights`` in turn.  They
    share ``share`` of all words by weight; no target exceeds ``most`` times
    the source's size, and what is cut off goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = W.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(x)) for x in weights]),
                          F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1)
    sources = sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most))
    # Sources reach their caps in the order of cap by weight: each level has the smaller caps full.
    rise = W.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    level = (share * F.sum("source_size").over(W.partitionBy())
             - F.coalesce(F.sum("cap").over(rise.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))) \
        / F.sum("weight").over(rise.rowsBetween(0, W.unboundedFollowing))
    full = F.col("level") * F.col("weight") >= F.col("cap")
    return (sources.withColumn("level", level)
            .withColumn("level", F.max(F.when(~full, F.col("level"))).over(W.partitionBy()))
            .withColumn("target", F.least(F.coalesce(F.col("level") * F.col("weight"), F.col("cap")), F.col("cap")))
            .select("source", "source_size", "target"))


def _weight(size: Column) -> Column:
    """The largest power of two that is not above ``size``, at least 1."""
    return F.pow(F.lit(2.0), F.length(F.bin(F.greatest(size.cast("long"), F.lit(1)))) - 1)


def _paces(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """``sources`` with ``pace``: documents are included with chance pace * weight, or 1, which adds up to the wanted words."""
    classes = sizes.groupBy(F.col("source").alias("of"), _weight(F.col("size")).alias("weight")).agg(F.sum("size").alias("words"))
    up = W.partitionBy("of").orderBy("weight")
    classes = (_join_sources(classes, "of", sources.filter("part > 0"), "inner")
               .withColumn("below", F.sum(F.col("words") * F.col("weight")).over(up))
               .withColumn("above", F.sum("words").over(W.partitionBy("of")) - F.sum("words").over(up)))
    # With all heavier documents certain, the others need this pace; the highest such pace is the one that fits.
    need = F.when(F.col("below") > 0, (F.col("part") * F.col("source_size") - F.col("above")) / F.col("below"))
    paces = classes.groupBy("of").agg(F.max(need).alias("pace"))
    return sources.join(paces, F.col("source").eqNullSafe(F.col("of")), "left").drop("of").fillna(0.0, ["pace"])


def _rank(doc_id: Column, size: Column, seed: int) -> Column:
    """Random odds by inclusion odds, mapped to 0..1 in the same order."""
    part = F.least(F.col("pace") * _weight(size), F.lit(1.0))
    chance = (F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    # With odds = (chance / (1 - chance)) / (part / (1 - part)), this is odds / (1 + odds).
    ahead = chance * (1 - part)
    return ahead / (ahead + (1 - chance) * part)


def plan(sizes: DataFrame, seed: int = 0, **targets) -> DataFrame:
    """Per source: size, target, certain ``whole`` copies and the last rank taken (``cut``) of the rest.

    ``sizes`` holds rows (doc_id, source, size) and is read several times.  The
    words are summed per source and rank cell first, so only the documents of one
    cell a source are ordered one by one.
    """
    sources = source_targets(sizes, **targets)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    sources = materialize(sources.withColumn("whole", F.floor(rate)).withColumn("part", rate - F.floor(rate)))
    sources = materialize(_paces(sizes, sources))
    ranked = (_join_sources(sizes.withColumnRenamed("source", "of"), "of", sources.filter("part > 0"), "inner")
              .withColumn("rank", _rank(F.col("doc_id"), F.col("size"), seed))
              .withColumn("cell", F.floor(F.col("rank") * RANK_CELLS))
              .withColumn("wanted", F.col("part") * F.col("source_size")))
    cells = ranked.groupBy("source", "cell").agg(F.sum("size").alias("words"), F.first("wanted").alias("wanted"))
    up_to = F.sum("words").over(W.partitionBy("source").orderBy("cell"))
    cells = cells.withColumn("before", up_to - F.col("words"))
    last = cells.filter("before < wanted and before + words >= wanted").select(
        F.col("source").alias("cell_source"), F.col("cell").alias("last_cell"), "before")
    same = F.col("source").eqNullSafe(F.col("cell_source")) & (F.col("cell") == F.col("last_cell"))
    near = ranked.join(last, same).withColumn(
        "middle", F.col("before") - F.col("size") / 2 + F.sum("size").over(
            W.partitionBy("source").orderBy("rank", "doc_id", "size")))
    cuts = near.groupBy(F.col("source").alias("cut_source")).agg(
        F.coalesce(F.max(F.when(F.col("middle") <= F.col("wanted"), F.col("rank"))),
                   F.min("last_cell") / float(RANK_CELLS)).alias("cut"))
    return materialize(sources.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left").select(
        "source", "source_size", "target", "whole", "part", "pace",
        F.coalesce("cut", F.when(F.col("part") > 0, F.lit(1.0)).otherwise(F.lit(-1.0))).alias("cut")))


def _join_sources(rows: DataFrame, of: str, sources: DataFrame, how: str) -> DataFrame:
    """Rows with their source's figures; a short list of sources is sent to the rows."""
    if sources.count() <= BROADCAST_SOURCES:
        sources = F.broadcast(sources)
    return rows.join(sources, column(of).eqNullSafe(F.col("source")), how)


def with_copies(rows: DataFrame, planned: DataFrame, seed: int = 0) -> DataFrame:
    """Rows (with doc_id and source) and how many ``copies`` of each the mix takes.

    Sizes are read from ``size`` or else counted in ``text``.  Equal ids of one
    size class in a source share a rank and are taken together.  A null source
    is a source of its own.
    """
    names = rows.columns
    plain = rows.select(*[column(c).alias(f"row_{i}") for i, c in enumerate(names)])
    at = {c.lower(): f"row_{i}" for i, c in enumerate(names)}
    size = F.col(at["size"]) if "size" in at else word_count(F.col(at["text"]))
    extra = F.when((F.col("part") > 0) & (_rank(F.col(at["doc_id"]), size, seed) <= F.col("cut")), 1).otherwise(0)
    joined = _join_sources(plain, at["source"], planned, "inner")
    return joined.select(*[F.col(f"row_{i}").alias(c) for i, c in enumerate(names) if c.lower() not in
                           ("source_size", "target", "copies")],
                         "source_size", "target", (F.col("whole") + extra).cast("long").alias("copies"))
