"""Queries that apply the operators to the tables of a data folder.

Each takes the session and a folder holding ``documents``, ``labels`` and
``benchmark`` as parquet, and reads the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.frames import materialize
from basketry.llm import (byte_pairs, decontamination, jaccard_join, language, lexical_search, mixing, personal_data,
                          quality, shards, toxicity)
from basketry.llm.rows import column, labelled_rows
from basketry.sources.tables import table_path

TRAINING_DOCUMENTS = 8_000
GOOD_QUALITY = 0.7
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def fold(folds: int) -> Column:
    """The fold of a document, from the checksum of its id."""
    return F.crc32(column("doc_id").cast("string")) % folds


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four of five labelled folds; the fifth is held out."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.train(labelled_rows(docs, read(spark, data_dir, "labels"), "toxic", fold(5) != 0,
                                         TRAINING_DOCUMENTS))
    return toxicity.score(docs, model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> quality.QualityModel:
    return quality.train(labelled_rows(docs, read(spark, data_dir, "labels"), "quality", fold(4) != 2,
                                       TRAINING_DOCUMENTS))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from three of four labelled folds; the other is held out."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return quality.score(docs, quality_model(spark, docs, data_dir)).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "score",
        (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two of three folds of those that name one."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.train(language.training_rows(docs, fold(3) != 1, TRAINING_DOCUMENTS))
    return language.identify(docs.drop("lang"), model).select(
        "doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score", "accepted")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix by source weight takes."""
    docs = read(spark, data_dir, "documents")
    sizes = materialize(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")))
    return mixing.with_copies(sizes, mixing.plan(sizes)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: how many identifiers of the usual form by kind, and all spans."""
    found = personal_data.detect(read(spark, data_dir, "documents"))
    names = F.array(*map(F.lit, personal_data.KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    every = F.array_sort(F.concat("base", "added"))
    return found.select("doc_id", *[count(k).alias(f"n_{name}") for k, name in enumerate(personal_data.KINDS)],
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(every).alias("spans"))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document: words hit and items met."""
    hits = decontamination.find_hits(read(spark, data_dir, "documents").select("doc_id", "text"),
                                     read(spark, data_dir, "benchmark"))
    hit = decontamination.hit_words(F.col("hit_spans"))
    return hits.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles."""
    return jaccard_join.link(read(spark, data_dir, "documents"), jaccard_join.Likeness(words=4, percent=85))


def vocabulary() -> shards.Vocabulary:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return shards.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token records in a shuffled training order, and the index of the shards."""
    return shards.write_shards(read(spark, data_dir, "documents"), vocabulary())


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that rank highest for the words of each benchmark item."""
    index = lexical_search.build_index(read(spark, data_dir, "documents"))
    return lexical_search.search(spark, index, read(spark, data_dir, "benchmark"))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded by byte pairs and decoded again: the number of ids, and digests of both."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coded = byte_pairs.encode(read(spark, data_dir, "documents").select("doc_id", "text"), ranks).drop("text")
    return byte_pairs.decode(coded, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
