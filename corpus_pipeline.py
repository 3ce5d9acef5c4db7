"""From raw documents to training shards: quality, near duplicates, benchmark passages, source mix, tokens.

``run(spark, data_dir)`` applies the stages to the ``documents`` table of a data
folder that also holds ``labels`` and ``benchmark``.  Each stage's result is
written to the shared folder and read by the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.frames import materialize
from basketry.llm import decontamination, jaccard_join, mixing, quality, queries, shards
from basketry.session import new_work_dir


def plain_names(docs: DataFrame, *needed: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``docs`` with only the needed columns under their own names, and a function that restores all columns.

    Documents may have columns of any name, also such that a stage uses itself.
    """
    names = [name if name in needed else f"other_{i}" for i, name in enumerate(docs.columns)]
    return docs.toDF(*names), lambda kept: kept.select(*names).toDF(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules score well; the rules are learned from the labelled ones."""
    docs, restored = plain_names(docs, "doc_id", "text")
    model = queries.quality_model(spark, docs, data_dir)
    return restored(quality.with_statistics(docs).filter(model.probability() >= queries.GOOD_QUALITY))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group that shares most of its shingles.

    Rows that share an id are told apart by their sets of shingles.  Those without words or id all stay.
    """
    docs, restored = plain_names(docs, "doc_id", "text")
    groups = materialize(jaccard_join.link_sets(docs).filter("doc_id is not null"))
    shared = materialize(groups.groupBy("doc_id").agg(F.count("*").alias("rows")).filter("rows > 1").select("doc_id"))
    copies = groups.filter("component_id <> doc_id").select("doc_id")
    single = docs.join(copies.union(shared).distinct(), "doc_id", "left_anti").select(*docs.columns)
    if shared.isEmpty():
        return restored(single)
    first = groups.filter("n_shingles > 0 and component_id = doc_id").join(shared, "doc_id").groupBy("doc_id", "group").agg(
        F.min("set").alias("set"))
    named = jaccard_join.set_names(docs.join(shared, "doc_id", "left_semi").select(*docs.columns))
    kept = named.join(first, ["doc_id", "set"], "left_semi").dropDuplicates(["doc_id", "set"])
    wordless = named.join(groups.filter("n_shingles = 0").select("doc_id", "set").distinct(), ["doc_id", "set"], "left_semi")
    return restored(single.union(kept.select(*docs.columns)).union(wordless.select(*docs.columns)))


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages they share with the benchmark."""
    docs, restored = plain_names(docs, "doc_id", "text", "n_chars")
    clean = decontamination.remove_hits(docs, queries.read(spark, data_dir, "benchmark"))
    return restored(clean.withColumn("n_chars", F.length("text").cast("long")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them."""
    docs, restored = plain_names(docs, "doc_id", "text", "source")
    sizes = materialize(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")))
    taken = mixing.with_copies(docs, mixing.plan(sizes)).filter("copies > 0")
    return restored(taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))))


def write_training_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token records in training order; returns the index of the shards."""
    return shards.write_shards(docs, queries.vocabulary())


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", remove_benchmark_passages),
    ("source mix", mix_sources),
    ("training shards", write_training_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's result."""
    docs = queries.read(spark, data_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
