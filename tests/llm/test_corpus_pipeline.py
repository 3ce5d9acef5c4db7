"""Stages of the corpus pipeline on small made-up tables."""

from __future__ import annotations

import pytest

import corpus_pipeline


def words(seed: int) -> str:
    return " ".join(f"w{seed}x{i}" for i in range(50))


def test_near_duplicates_leave_one_row_of_each_group(spark):
    # Made-up rows: a repeated row, an id with a copy and a text of its own, an id with two texts of its own, an id
    # with two near copies, and repeated rows without words or id.
    a, b, c, d, e, f = map(words, range(6))
    rows = [(1, a), (1, a), (2, a), (2, b), (3, c), (4, c), (5, ""), (5, ""), (6, d), (6, e), (7, f), (7, f + " more"), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    near = [r for r in got if r[0] == 7]
    assert len(near) == 1 and near[0] in rows
    assert sorted(set(got) - set(near), key=str) == sorted({(1, a), (2, b), (3, c), (5, ""), (6, d), (6, e), (None, a)}, key=str)
    assert len(got) == 9


# Columns of the user's own, named like those that the stages add or with a dot.
OWN = ["n.words", "size", "copies", "set", "stat_log_words", "target", "entry"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up documents, quality labels and a benchmark item; good documents are long, bad ones repeat a word."""
    folder = tmp_path_factory.mktemp("corpus")
    passage = words(500)
    rows = [(i, words(i) if i % 2 else "spam " * (3 + i % 5), f"s{i % 3}") for i in range(120)]
    rows += [(200, None, "s1"), (201, "", None), (202, words(1), "s1"), (203, words(300) + " " + passage + " " + words(301), "s2")]
    docs = spark.createDataFrame([(i, t, "en", s, len(t or ""), *[7] * len(OWN)) for i, t, s in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, "
                                 + ", ".join(f"`{c}` int" for c in OWN))
    docs.write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame([(i, i % 2, 0) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(
        str(folder / "labels.parquet"))
    spark.createDataFrame([(0, passage)], "item_id long, text string").write.parquet(str(folder / "benchmark.parquet"))
    return docs, str(folder), passage


def test_every_stage_keeps_columns_of_any_name(spark, tables):
    docs, folder, passage = tables
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), folder).count() == 0
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert rows and all(r[c] == 7 for r in rows for c in OWN)


def test_stages_take_out_what_they_are_for(spark, tables):
    docs, folder, passage = tables
    good = {r.doc_id for r in corpus_pipeline.keep_good_quality(spark, docs, folder).collect()}
    assert good & set(range(120)) == set(range(1, 120, 2))
    single = {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, folder).collect()}
    assert 202 not in single and {1, 203, 200, 201} <= single
    clean = {r.doc_id: r for r in corpus_pipeline.remove_benchmark_passages(spark, docs, folder).collect()}
    assert passage not in clean[203].text and clean[203].text.startswith(words(300)) and clean[203].n_chars == len(clean[203].text)
    assert clean[1].text == words(1) and len(clean) == docs.count()


def test_run_writes_records_of_what_is_left(spark, tables):
    docs, folder, _ = tables
    index = corpus_pipeline.run(spark, folder).collect()
    found = {i for r in index for i in r.doc_ids}
    assert found and found <= set(range(1, 120, 2)) | {203} and [r.slot for r in sorted(index)] == list(range(len(index)))
