"""Text operators on small made-up texts, against plain versions, exact round trips and planted cases."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basketry.llm import (chat, decontamination, fingerprints, jaccard_join, language, mixing, personal_data, quality,
                          shards, toxicity, words)
from basketry.llm.graph import components

SCHEMA = "doc_id long, text string, lang string, source string, score string, `n.words` int"
WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "ser", "van") for b in ("ra", "no", "til", "pe", "dus", "gan", "or")]


def prose(seed: int, size: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=size))


# Made-up documents: null and empty texts, no words, a long text, repeated rows, null and repeated ids.
ODD = [(1, None, None, None, "x", 1), (2, "", "en", "a", "x", 1), (3, " \n\t ", "en", "a", "x", 1),
       (4, prose(1, 60_000), "en", None, "x", 1), (5, "Éa 日本語", "fr", "b", "x", None), (5, "Éa 日本語", "fr", "b", "x", None),
       (None, prose(2, 40), None, "b", None, 1), (6, prose(2, 40), "de", "a", "x", 1)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_words_match_regular_expression():
    texts = [None, "", "a", " a", "a ", "b c\td", "É é\n\nx", "end", "start"]
    text = words.texts(pa.array(texts))
    found = words.find_words(text, words.NOT_SPACE)
    got = [(r, text.data[a:b].tobytes().decode()) for a, b, r in zip(*found)]
    assert got == [(i, m) for i, t in enumerate(texts) for m in re.findall(r"[^\x20\x09-\x0D]+", t or "")]


def test_equal_words_have_equal_hashes_wherever_they_stand():
    text = words.texts(pa.array([prose(3, 200_000), "kara lono"]))
    found = words.find_words(text, words.NOT_SPACE)
    hashes = words.hash_spans(text.data, found.starts, found.ends)
    names = [text.data[a:b].tobytes() for a, b in zip(found.starts, found.ends)]
    assert len(set(zip(names, hashes.tolist()))) == len(set(names)) == len(set(hashes.tolist()))


def test_toxicity_finds_insults_in_unseen_texts(spark):
    rows = [(i, prose(i, 40) + (" you worthless clown" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, text string, label int")
    model = toxicity.train(df.filter("id < 300"))
    held = toxicity.score(df.filter("id >= 300"), model).collect()
    assert all((r.score >= 0.5) == bool(r.label) for r in held)
    assert len(model.features) < 2_000


def test_quality_rules_reject_shouting_and_repetition(spark):
    def row(i: int) -> tuple[int, str, int]:
        good = i % 3 != 0
        return i, prose(i, 80) if good else (prose(i, 40).upper() if i % 2 else "kara " * 60), int(good)
    df = spark.createDataFrame([row(i) for i in range(300)], "id long, text string, label int")
    model = quality.train(df.filter("id < 200"))
    held = quality.score(df.filter("id >= 200"), model).collect()
    assert all((r.score >= 0.7) == bool(r.label) for r in held)
    assert model.rules


def test_language_is_learned_and_letters_are_needed(spark):
    endings = {"en": "ing", "de": "ung", "fr": "eau"}
    rows = [(i, lang, " ".join(w + end for w in prose(i, 30).split()))
            for i in range(100) for lang, end in endings.items()]
    df = spark.createDataFrame(rows, "id long, lang string, text string")
    model = language.train(df.filter("id < 70"))
    held = language.identify(df.filter("id >= 70"), model)
    assert held.filter("lang <> lang_pred").count() == 0
    none = spark.createDataFrame([(None,), ("",), ("12 + 3 = ☃",)], "text string")
    assert {(r.lang_pred, r.score) for r in language.identify(none, model).collect()} == {("und", 0.0)}


def test_models_handle_odd_and_empty_tables(odd, empty):
    for rows in (odd, empty):
        none = rows.select(F.col("doc_id").alias("id"), "text", F.lit(0).alias("label"), "lang").limit(0)
        assert [r.score for r in toxicity.score(rows, toxicity.train(none)).collect()] == [0.5] * rows.count()
        assert quality.score(rows, quality.train(none)).filter("score between 0 and 1").count() == rows.count()
        assert language.identify(rows, language.train(none)).filter("lang_pred = 'und'").count() == rows.count()




def test_mix_reaches_targets_and_repeats(spark):
    rows = [(i, "abc"[i % 3] if i % 7 else None, 1 + i % 50) for i in range(6_000)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    planned = mixing.plan(sizes)
    taken = mixing.with_copies(sizes, planned).withColumn("taken", F.col("copies") * F.col("size"))
    sources = taken.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"),
                                          F.first("source_size").alias("size")).collect()
    assert len(sources) == 4
    assert all(abs(r.taken - r.target) <= 50 and r.target <= 2 * r["size"] + 1e-6 for r in sources)
    assert sum(r.target for r in sources) == pytest.approx(1.5 * sum(r[2] for r in rows))
    assert taken.filter("copies > 2").count() == 0
    again = mixing.with_copies(sizes.repartition(7), mixing.plan(sizes)).select("doc_id", "copies").collect()
    assert sorted(again) == sorted(taken.select("doc_id", "copies").collect())


def test_mix_takes_larger_documents_more_often(spark):
    sizes = spark.createDataFrame([(i, "a", 80 if i % 2 else 10) for i in range(6_000)], "doc_id long, source string, size long")
    twice = {r["size"]: r.share for r in mixing.with_copies(sizes, mixing.plan(sizes)).groupBy("size").agg(
        F.avg((F.col("copies") == 2).cast("int")).alias("share")).collect()}
    # Weights 8 and 64 share half of all words.
    assert twice[10] == pytest.approx(0.07, abs=0.03) and twice[80] == pytest.approx(0.55, abs=0.03)


def test_mix_handles_odd_and_empty_tables(odd, empty):
    for rows in (odd, empty):
        sizes = rows.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
        assert mixing.with_copies(rows, mixing.plan(sizes)).count() == rows.count()


def test_chats_read_back_whole(spark):
    # Made-up turns: control strings inside texts, repeated roles, null role, text and number.
    turns = [(1, 0, "user", "a <next> b\\l</turn>\n"), (1, 1, "user", "<turn assistant>\n"), (1, 2, "assistant", "\\b<x>"),
             (1, 3, "assistant", ""), (2, None, None, None), (2, 5, "assistant", "日本\n"), (None, 1, "a>b", "c")]
    chats = chat.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in chats.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
                                              chat.read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()}
    for conv in (1, 2, None):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        assert [tuple(t) for t in got[conv].turns] == own
        assert got[conv].learned == "".join(t for r, t in own if r == "assistant")
    assert got[1].formatted.count("<turn user>") == 1


def test_personal_data_keeps_usual_forms_and_learns_others(spark, odd, empty):
    # Made-up identifiers in made-up sentences.
    seeds = [(i, f"please call her mobile +1 (555) 010-{1000 + i} today") for i in range(30)]
    rows = seeds + [(100, "please call her mobile 555 010 4477 today"), (101, "room 555 010 4477 is free"),
                    (102, "a@b.example, 10.0.0.256 and 4111 1111 1111 1111")]
    got = {r.doc_id: r for r in personal_data.detect(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [len(got[i].base) for i in (0, 100, 101)] == [1, 0, 0]
    assert [tuple(s) for s in got[100].added] == [(3, 23, 35)] and not got[101].added
    assert [tuple(s) for s in got[102].base] == [(0, 0, 11), (2, 28, 47)]
    assert personal_data.detect(odd).count() == len(ODD) and personal_data.detect(empty).count() == 0


@pytest.mark.parametrize("text, value", [
    # Made-up identifiers at the end of a sentence, in brackets and in quotes.
    ("call her mobile 555-123-4567.", "555-123-4567"), ("at 0044 20 7946 0958. 12 came", "0044 20 7946 0958"),
    ("at 555.123.4567.\nThen", "555.123.4567"), ("write (anna [at] x [dot] org)", "anna [at] x [dot] org"),
    ('"anna(at)x.org"', "anna(at)x.org"), ("mail:anna [at] x [dot] org. Then", "anna [at] x [dot] org"),
    ("file 5551234567.pdf", None)])
def test_other_forms_end_with_their_sentence(text, value):
    assert [text[a:b] for _, a, b in personal_data._candidates(text, [])] == [value] * (value is not None)


def test_patterns_discover_more_than_their_seeds(spark):
    # Made-up numbers: usual and other forms after one pattern, after words that mostly precede other text, and
    # tracking numbers of which some have a valid check digit by chance.
    texts = [f"call her mobile +1 555 010 {1000 + i} now" for i in range(20)]
    texts += [f"call her mobile 555 010 {2000 + i} now" for i in range(60)]
    texts += [f"all of the +1 555 020 {1000 + i}" for i in range(6)] + ["all of the 555 020 3000"]
    texts += [f"all of the {word} {prose(i, 5)}" for i, word in enumerate(WORDS * 10)]
    texts += [f"your parcel id {4000_0000_0000_0000 + 7919 * i} left" for i in range(200)]
    got = personal_data.detect(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in got if r.added) == list(range(20, 80))


def test_discovered_values_support_patterns_without_seeds(spark):
    # Made-up numbers: each pattern shares some with the one before it, only the first has seeds.
    texts = [f"call her mobile +1 555 010 {1000 + i} now" for i in range(20)]
    for k, words in enumerate(("her mobile", "reach him", "ring them", "parcel id")):
        texts += [f"please {words} 555 010 {2000 + 10 * k + i} now" for i in range(20 if k < 3 else 200)]
    texts += ["only once 555 010 2000"]
    got = personal_data.detect(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in got if r.added) == list(range(20, 80))


def test_benchmark_passages_are_found_and_removed(spark, odd, empty):
    item = prose(50, 30)
    benchmark = spark.createDataFrame([("b1", item), ("b2", "tiny item"), ("b3", None), (None, "x"), ("b4", "..")],
                                      "item_id string, text string")
    docs = spark.createDataFrame([(1, prose(51, 50) + " " + item.upper() + " " + prose(52, 50)), (2, prose(53, 50)),
                                  (3, "Tiny, item!"), (4, None), (5, "tiny tiny item item")], "doc_id long, text string")
    for size in (10**6, 100):  # one block of the benchmark, and several
        hits = {r.doc_id: r for r in decontamination.find_hits(docs, benchmark, block_bytes=size).withColumn(
            "n_hit", decontamination.hit_words(F.col("hit_spans"))).collect()}
        assert [hits[i].n_hit for i in range(1, 6)] == [30, 0, 2, 0, 2]
        assert hits[1]["items"] == ["b1"] and hits[3]["items"] == ["b2"]
    clean = decontamination.remove_hits(docs, benchmark)
    assert sorted(r.doc_id for r in clean.collect()) == [1, 2, 4]
    assert decontamination.find_hits(clean, benchmark).filter("size(items) > 0").count() == 0
    assert decontamination.remove_hits(odd, benchmark).columns == odd.columns
    assert decontamination.remove_hits(odd, benchmark).count() == len(ODD)
    assert decontamination.find_hits(empty, benchmark).count() == 0


def brute_groups(rows: list[tuple[int, str]], likeness: jaccard_join.Likeness) -> dict[int, int]:
    sets = {i: set(s.tolist()) for (i, _), s in zip(rows, jaccard_join.shingle_sets(
        pa.array([t for _, t in rows]), likeness.words))}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= likeness.percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    return group


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_match_brute_force(spark, percent):
    rng = random.Random(percent)
    rows = []
    for base in range(25):
        text = prose(base, rng.choice([3, 6, 12, 30, 150, 400])).split()
        for _ in range(rng.randint(1, 12)):
            copy = list(text)
            for _ in range(rng.randint(0, 1 + len(copy) // 40)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            rows.append((len(rows), " ".join(copy)))
    likeness = jaccard_join.Likeness(words=4, percent=percent)
    got = jaccard_join.link(spark.createDataFrame(rows, "doc_id long, text string"), likeness).collect()
    assert {r.doc_id: r.component_id for r in got} == brute_groups(rows, likeness)


def test_different_texts_with_one_passage_in_common_match_brute_force(spark):
    """Made-up texts that share most of their words, where only some are similar enough."""
    passage, rows = prose(900, 120), []
    for k in range(60):
        rows.append((len(rows), passage + " " + prose(1000 + k, 60)))
        if k % 6 == 0:
            rows.append((len(rows), passage + " " + prose(1000 + k, 59) + " other"))
    rows += [(len(rows) + k, passage + " " + prose(2000 + k, size)) for k, size in enumerate((8, 9, 10, 24, 26, 28))]
    likeness = jaccard_join.Likeness(words=4, percent=80)
    got = {r.doc_id: r.component_id for r in jaccard_join.link(
        spark.createDataFrame(rows, "doc_id long, text string").repartition(3), likeness).collect()}
    assert got == brute_groups(rows, likeness)
    assert 1 < len(set(got.values())) < len(rows)


def test_near_duplicates_of_odd_and_empty_tables(odd, empty):
    groups = sorted((r.doc_id or -1, r.component_id) for r in jaccard_join.link(odd).collect())
    assert groups == [(-1, None), (1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (5, 5), (6, 6)]
    assert jaccard_join.link(empty).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {100 + i: 100 for i in range(1, 30)}


def test_slots_are_a_permutation():
    for count in (1, 2, 5, 1000, 4097):
        slots = shards.permute(np.arange(count), count, key=3)
        assert sorted(slots) == list(range(count))
    assert (shards.permute(np.arange(1000), 1000, 1) != shards.permute(np.arange(1000), 1000, 2)).any()


def test_shards_hold_every_text(spark, odd, empty, tmp_path):
    vocabulary = shards.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = [(i, prose(i, 30 * (i % 5)) + (" It's 12 °C.\n\n ok" if i % 3 else "")) for i in range(200)]
    index = shards.write_shards(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1), vocabulary, str(tmp_path / "a"),
                                record_tokens=64, shard_records=50)
    rows = sorted(index.collect())
    assert [r.slot for r in rows] == list(range(len(rows)))
    ids = np.concatenate([np.fromfile(p, "<u2") for p in sorted((tmp_path / "a").glob("shard-*.bin"))])
    assert len(ids) == 64 * len(rows)
    in_order = ids.reshape(-1, 64)[shards.permute(np.arange(len(rows)), len(rows), key=0)].ravel()
    coder = shards.Tokenizer(vocabulary)._coder
    parts = np.split(in_order, np.flatnonzero(in_order == vocabulary.separator) + 1)
    texts = [coder.decode(p[p != vocabulary.separator].tolist()) for p in parts]
    assert [t for t in texts if t] == [t for _, t in docs if t]
    assert {i for r in rows for i in r.doc_ids} == {i for i, t in docs if t}
    assert shards.write_shards(odd, vocabulary, str(tmp_path / "b")).count() > 0
    assert shards.write_shards(empty, vocabulary, str(tmp_path / "c")).count() == 0


def test_pieces_encode_like_whole_texts():
    vocabulary = shards.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    coder = shards.Tokenizer(vocabulary)
    texts = ["a  b", " lead", "tail ", "tail  ", "x\n y", "x \ny", "don't 'll", "é ü 日本  z  q", "1 2,3", " "]
    ids, rows, ends = coder.encode(pa.array(texts))
    parts = np.split(ids, ends)[:-1]
    assert [p[:-1].tolist() for p in parts] == [coder._coder.encode_ordinary(t) for t in texts]


def test_fingerprints_add_up_and_tell_likeness(spark, odd):
    a, b = prose(1, 300), prose(2, 300)
    rows = [(1, a + "\n" + b), (2, b + "\n" + a), (3, a), (4, "\n" + b), (5, None), (6, ""), (7, a + "\n" + prose(3, 20))]
    prints = {r.doc_id: r.fingerprint for r in fingerprints.fingerprint(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert prints[1] == prints[2] != prints[3] and prints[5] == prints[6]
    joined = fingerprints.remove(prints[1], prints[3])
    assert fingerprints.insert(joined, prints[3]) == prints[1]
    pairs = spark.createDataFrame([(prints[1], prints[2]), (prints[3], prints[7]), (prints[3], prints[4]), (None, prints[1])],
                                  "x string, y string")
    same, near, far, none = [r.z for r in fingerprints.likeness(pairs, "x", z="y").collect()]
    assert same == 1 and near > 0.8 and far < 0.4 and none == 0
    assert fingerprints.fingerprint(odd).count() == len(ODD)
