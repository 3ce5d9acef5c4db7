"""Text operators against plain Python versions of what they compute, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from basketry.llm import decontamination, fingerprints, mixing, personal_data, queries

WORDS = ["ka", "Lo", "mi", "tu", "Ser", "van", "É", "7"]


def plain_hits(text: str | None, items: list[tuple[str, str]], window: int) -> tuple[int, int, list[str]]:
    """Words, words inside a benchmark window, and the items met."""
    def words(t: str | None) -> list[str]:
        lower = "".join(c.lower() if c.isascii() else c for c in t or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    own, hit, met = words(text), set(), set()
    for name, item in items:
        item = words(item)
        size = min(window, len(item))
        for k in range(len(item) - size + 1 if size else 0):
            for at in range(len(own) - size + 1):
                if own[at:at + size] == item[k:k + size]:
                    hit |= set(range(at, at + size))
                    met.add(name)
    return len(own), len(hit), sorted(met)


@pytest.mark.parametrize("block_bytes", [10**6, 60])
def test_benchmark_hits(spark, block_bytes):
    rng = random.Random(5)
    items = [(f"b{k % 25}", " ".join(rng.choices(WORDS, k=rng.choice([0, 1, 3, 4, 5, 9])))) for k in range(30)] * 2
    items = [(name, text) for name, text in items if len(text.split()) != 1]
    docs = [(k, rng.choice([" ", "-", ", "]).join(rng.choices(WORDS, k=rng.choice([0, 2, 10, 60])))) for k in range(60)] + [(60, None)]
    found = decontamination.find_hits(spark.createDataFrame(docs, "doc_id long, text string"),
                                      spark.createDataFrame(items, "item_id string, text string"), window=4, block_bytes=block_bytes)
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.withColumn(
        "n_hit", decontamination.hit_words(F.col("hit_spans"))).collect()}
    assert got == {k: plain_hits(text, items, 4) for k, text in docs}


def plain_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Shares by weight; what is above twice a source's size goes to the others until nothing is."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    left, full = 1.5 * sum(sizes.values()), {}
    while True:
        open_ = [s for s in order if s not in full]
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = [s for s in open_ if share[s] > 2 * sizes[s]]
        if not over:
            return full | share
        for s in over:
            full[s] = 2.0 * sizes[s]
            left -= full[s]


def test_mix_targets_and_taken_words(spark):
    rng = random.Random(6)
    rows = [(k, rng.choice(["a", "b", "b", "b", "c", "d", "É", None]), rng.randint(0, 40)) for k in range(3000)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, size long")
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, source, size in rows:
        sizes[source] += size
    want = plain_targets(sizes)
    mixed = mixing.with_copies(frame, mixing.plan(frame)).collect()
    assert len(mixed) == len(rows)
    for r in mixed:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source]) and 0 <= r.copies <= 2
        taken[r.source] += r.copies * r["size"]
    assert all(abs(taken[s] - want[s]) <= 40 for s in want)


def luhn(digits: str) -> bool:
    values = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in values) % 10 == 0


def plain_personal_data(text: str | None) -> list[tuple[int, int, int]]:
    """Kind, start and end of e-mail addresses, IP addresses, card numbers and phone numbers."""
    def digits(m: re.Match) -> str:
        return re.sub(r"[^0-9]", "", m[0])

    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    return [(kind, *m.span()) for kind, (rule, fits) in enumerate(rules) for m in re.finditer(rule, text or "") if fits(m)]


def test_personal_data_of_usual_forms(spark):
    """Identifiers are made up: random pieces put together, most of them invalid."""
    rng = random.Random(7)
    pieces = ["a.b@c.de", "@", ".", "10.0.0.1", "256.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (30) 123456",
              "+1", " ", "-", "é日", "x", "5", "1.2.3.4.5", "\n", "+", "a@b", "(", ")"]
    docs = [(k, "".join(rng.choices(pieces, k=rng.randint(0, 25)))) for k in range(400)] + [(400, None)]
    found = personal_data.detect(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    got = {r.doc_id: [(s["kind"], s["start"], s["end"]) for s in r.base] for r in found}
    assert got == {k: plain_personal_data(text) for k, text in docs}


def test_counts_of_personal_data_leave_out_what_only_its_context_gives_away(spark, tmp_path):
    """Numbers are made up."""
    texts = [f"Please call me at +49 30 1234{k:03d} today." for k in range(30)] + [
        f"Please call me at 030 9876{k:03d} today." for k in range(5)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in queries.personal_data_spans(spark, str(tmp_path)).collect()}
    assert all(found[k].spans.startswith("phone:18:") for k in range(35))
    assert [found[k].n_phone for k in range(35)] == [1] * 30 + [0] * 5


def test_fingerprints_are_equal_for_the_same_paragraphs_only(spark):
    rng = random.Random(8)
    docs = [(k, "\n".join(rng.choices(["a b", "b a", "", "c", "c d é"], k=rng.randint(1, 4)))) for k in range(300)] + [(300, None)]
    by_print, by_text = defaultdict(set), defaultdict(set)
    for r in fingerprints.fingerprint(spark.createDataFrame(docs, "doc_id long, text string")).collect():
        by_print[r.fingerprint].add(r.doc_id)
        by_text[tuple(sorted((r.text or "").split("\n")))].add(r.doc_id)
    assert sorted(map(sorted, by_print.values())) == sorted(map(sorted, by_text.values()))
