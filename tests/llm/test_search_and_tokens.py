"""Ranked search, conversation trees and byte-pair encoding on small made-up rows, against plain versions."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.sql import functions as F

from basketry.llm import byte_pairs, lexical_search, personal_data, prefix_trie, tokens
from tests.llm.test_operators import ODD, SCHEMA, prose

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs: dict, query: set[str], k: int) -> list[tuple]:
    """The k best (doc_id, score), every document scored by every word."""
    counts = {i: Counter(words(text)) for i, text in docs.items()}
    sizes = {i: c.total() for i, c in counts.items()}
    n, total, df = sum(1 for s in sizes.values() if s), sum(sizes.values()), Counter(t for c in counts.values() for t in c)
    scores = {i: sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                     * (10**9 * c[t] // (1000 * c[t] + 8 * (10 + 90 * sizes[i] * n // total))) for t in query if t in c)
              for i, c in counts.items()}
    return sorted(((i, s) for i, s in scores.items() if s), key=lambda x: (-x[1], x[0]))[:k]


def test_search_ranks_like_scoring_every_document(spark, tmp_path):
    random.seed(5)
    frequent = ["the", "of", "and", "to", "in", "a"]
    docs = {i: " ".join(random.choices(frequent, k=random.randint(0, 30)) + prose(i % 90, i % 7).split()) for i in range(400)}
    docs |= {1000: None, 1001: "", 1002: "É-é 7x The"}
    queries = [(i, " ".join(random.sample(frequent, 4)) + " " + prose(i, 3)) for i in range(12)] + [
        (50, "nowhere"), (51, None), (52, "..."), (None, "the"), (53, "The the é"), (53, "of")]
    rows = spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(9)
    index = lexical_search.build_index(rows, str(tmp_path / "index"))
    found = defaultdict(list)
    for r in lexical_search.search(spark, index, spark.createDataFrame(queries, "item_id long, text string"), 5).collect():
        found[r.item_id].append((r["rank"], r.doc_id, r.score))
    texts = defaultdict(set)
    for item, text in queries:
        texts[item].update(words(text))
    del texts[None]
    want = {i: [(n, *hit) for n, hit in enumerate(ranked(docs, query, 5), 1)] for i, query in texts.items()}
    assert {i: sorted(hits) for i, hits in found.items()} == {i: hits for i, hits in want.items() if hits}

    # all segments in one task, where the results so far let words and segments be skipped
    distinct = sorted({word for query in texts.values() for word in query})
    hashes = np.array([lexical_search._hashes(lexical_search.pa.array([word]))[0][0] for word in distinct])
    order = np.argsort(hashes)
    segments = spark.read.parquet(str(tmp_path / "index" / "segments"))
    weights = lexical_search._weights(index.documents, lexical_search._frequencies(segments, hashes[order]))
    place = {distinct[i]: n for n, i in enumerate(order)}
    task = lexical_search._Search(index, hashes[order], weights, [[place[t] for t in q] for q in texts.values()], 5)
    for row in segments.collect():
        task.add(row.asDict())
    assert [list(zip(ids.tolist(), scores.tolist())) for scores, ids in task.best] == [ranked(docs, q, 5) for q in texts.values()]


def test_index_files_hold_few_segments_together(spark, tmp_path):
    text = F.expr("array_join(transform(sequence(1, 50000), n -> string(xxhash64(n, id))), ' ')")
    docs = spark.range(0, 50, 1, 1).select(F.col("id").alias("doc_id"), text.alias("text"))
    lexical_search.build_index(docs, str(tmp_path / "index"))
    for kind in ("lists", "segments"):
        files = [pq.ParquetFile(f).metadata for f in (tmp_path / "index" / kind).glob("*.parquet")]
        assert sum(f.num_rows for f in files) > 4
        assert max(f.row_group(k).total_byte_size for f in files for k in range(f.num_row_groups)) <= 3 * lexical_search.SEGMENT_BYTES


def test_joint_bounds_are_tighter_than_single_ones():
    index = lexical_search.Index("", 1, 1, (3, 4))
    task = lexical_search._Search(index, np.array([3, 4, 5], np.uint64), np.ones(3), [], 1)
    assert task._bounds([0, 1, 2], [10, 12, 20], np.array([[10, 13], [13, 12]])) == [0, 10, 13, 33]


def test_search_over_odd_and_empty_tables(spark, tmp_path):
    odd = spark.createDataFrame(ODD, SCHEMA)
    query = spark.createDataFrame([("x", prose(1, 3), 1), ("y", "日本語", 2)], "item_id string, text string, score int")
    hits = lexical_search.search(spark, lexical_search.build_index(odd, str(tmp_path / "odd")), query).collect()
    assert {(r.item_id, r.doc_id) for r in hits} == {("x", 4), ("x", 6), ("y", 5)}
    nothing = lexical_search.build_index(odd.limit(0), str(tmp_path / "none"))
    assert lexical_search.search(spark, nothing, query).count() == 0
    assert lexical_search.search(spark, nothing, query.limit(0)).count() == 0


def plain_tree(conversations: dict) -> set[tuple]:
    """Every node of the tree, counted from all members of all beginnings."""
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    return {(min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), leaves[node], saved[node],
             hashlib.sha256(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(node)).encode()).hexdigest())
            for node, m in members.items()}


def test_prefix_tree_counts_like_a_plain_tree(spark):
    # Made-up chats: few distinct turns, so many share beginnings, and one that a third of them repeat whole.
    random.seed(3)
    chats = {c: tuple((("user", "assistant")[i % 2], random.choice(["hi", "hi there", "", "ok  then"]))
                      for i in range(random.randint(1, 6))) for c in range(200)}
    chats |= {c: (("user", "same"), ("assistant", "same again")) for c in range(200, 320)}
    rows = [(c, i, *turn, "x") for c, turns in chats.items() for i, turn in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, words string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in (*chats, 500, 501)], "conv_id long")
    got = [tuple(r) for r in prefix_trie.build(turns, ids).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_tree(chats | {500: (), 501: ()})


def test_ends_of_a_shared_node_come_in_parts(monkeypatch):
    monkeypatch.setattr(prefix_trie, "ENDS_A_ROW", 3)
    shared = prefix_trie.child_name(prefix_trie.ROOT, b"a")
    rows = [(i, [b"a"], [2]) for i in range(7)] + [(9, [b"a", b"b"], [2, 5])]
    found = list(prefix_trie.walk(rows, {prefix_trie.ROOT, shared}))
    assert [(r[0], r[-1]) for r in found if r[-1]] == [(0, "0,1,2"), (3, "3,4,5"), (6, "6")]
    assert [r[3] for r in found if r[8] == shared and not r[-1]] == [8]


def test_prefix_tree_of_odd_and_empty_tables(spark):
    schema = "conv_id string, turn long, role string, text string, depth int, `n.words` int"
    rows = [("a", 1, "user", "one two", 1, 1), ("a", None, None, None, 1, 1), ("b", 0, "", "", 1, 1), (None, 0, "user", "x", 1, 1)]
    rows += [("c", i, "user", "long", 1, 1) for i in range(1500)]
    got = {tuple(r) for r in prefix_trie.build(spark.createDataFrame(rows, schema)).collect()}
    assert got == plain_tree({"a": (("", ""), ("user", "one two")), "b": (("", ""),), "c": (("user", "long"),) * 1500})
    assert prefix_trie.build(spark.createDataFrame([], schema)).count() == 0


@pytest.fixture(scope="module")
def coder():
    return tiktoken.Encoding("own", pat_str=tokens.SPLIT, mergeable_ranks=tokens.read_ranks(RANKS), special_tokens={})


def test_ids_equal_a_plain_encoder_and_decode_back(spark, coder):
    texts = [None, "", " ", "  a  b", "x\n y \n", "don't 'll", "Éa 日本語  z", "a" * 5000, " " * 3000 + "b", "<|endoftext|>", prose(1, 20_000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'mine' as IDs", "1 as `n.words`")
    rows = byte_pairs.decode(byte_pairs.encode(docs, RANKS), RANKS).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == coder.encode_ordinary(text)
        assert bytes(row.decoded).decode() == text and row["n.words"] == 1
    assert byte_pairs.encode(docs.limit(0), RANKS).count() == 0
    assert [r.decoded for r in byte_pairs.decode(spark.createDataFrame([(None,)], "ids binary"), RANKS).collect()] == [None]


def test_merges_keep_their_order_under_any_ranks():
    """Made-up rank tables, in which a later merge can make way for an earlier one."""
    rnd = random.Random(1)
    for _ in range(300):
        longer = list({bytes(rnd.choices(b"abc", k=rnd.randint(2, 5))) for _ in range(rnd.randint(3, 14))})
        rnd.shuffle(longer)
        ranks = {token: i for i, token in enumerate([bytes([b]) for b in range(256)] + longer)}
        plain = tiktoken.Encoding("own", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
        texts = ["".join(rnd.choices("abc", k=rnd.randint(1, 14))) for _ in range(8)]
        texts = [t for t in texts if t.encode() not in ranks]
        merged = byte_pairs.MergeReplay(ranks).merge([t.encode() for t in texts])
        assert [np.frombuffer(ids, np.uint32).tolist() for ids in merged] == [plain.encode_ordinary(t) for t in texts]


def test_words_before_an_identifier_may_be_far_away():
    text = "Please Call her" + " -" * 90 + " 5551234, or her9"
    assert personal_data._before(text, [text.index("555"), 0, 3, len(text) - 1]) == ["call her", "", "ple", "or her"]
