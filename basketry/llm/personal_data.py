"""Finding personal data: fixed patterns, and identifiers that their context gives away.

Addresses, card and phone numbers of the usual form are found by pattern.  They
are also the seeds of a bootstrap: the words in front of them induce lexical
patterns, these are judged by how often an identifier follows rather than other
text, and patterns that prove reliable pick up identifiers in other forms, which
in turn support further patterns.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.frames import materialize
from basketry.llm.jaccard_join import HashFilter
from basketry.llm.rows import add_columns, column, limit_batches

KINDS = ("email", "ip", "card", "phone")
MIN_SEEDS = 5
DAMPING = 0.9
LUCKY = 0.2  # twice the share of numbers that have a valid check digit by chance

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
# Other forms an identifier can take: hidden @ signs, and digit groups without + or a valid check digit.
# A full stop ends them: it joins neither a capital letter nor another number after a space.
_HIDDEN = re.compile(r"(?<![\w.%+-])[A-Za-z0-9._%+-]{1,64} ?[\[({]at[\])}] ?[A-Za-z0-9-]{1,63}"
                     r"(?:(?:\.| \. ?|\. (?-i:(?=[a-z0-9]))| ?[\[({]dot[\])}] ?)[A-Za-z0-9-]{1,63}){1,5}", re.IGNORECASE)
_GROUPS = re.compile(r"(?<![\w.+-])[(0-9](?:[0-9 ()-]|\.(?! )){5,30}[0-9](?![\w-]|\.\w)")
_WORD = re.compile(r"[^\W\d_]+")

_SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.IntegerType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
    T.StructField("before", T.StringType()), T.StructField("value", T.StringType())]))
_FOUND = T.StructType([T.StructField("base", _SPANS), T.StructField("maybe", _SPANS)])


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, looked for around each @ so that long words cost no more than short ones."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            free = found.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all identifiers of the usual form, by kind and then start."""
    spans = [(0, a, b) for a, b in _emails(text)]
    for found in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found[0].split(".")):
            spans.append((1, found.start(), found.end()))
    for found in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", found[0])
        if 13 <= len(digits) <= 19 and _luhn(digits):
            spans.append((2, found.start(), found.end()))
    for found in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", found[0])) <= 15:
            spans.append((3, found.start(), found.end()))
    return spans


def _candidates(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Identifiers in other forms that overlap none of the usual form."""
    spans = [(0, m.start(), m.end()) for m in _HIDDEN.finditer(text)] if "at" in text.lower() else []
    for found in _GROUPS.finditer(text):
        digits = len(_NOT_DIGIT.sub("", found[0]))
        if 7 <= digits <= 19:
            spans.append((2 if digits >= 13 else 3, found.start(), found.end()))
    return [s for s in spans if all(s[2] <= b[1] or s[1] >= b[2] for b in base)]


def _before(text: str, starts: list[int]) -> list[str]:
    """The two words in front of each place, in lower case, however far away they are."""
    words = [found.span() for found in _WORD.finditer(text)] if starts else []
    firsts = [first for first, _ in words]
    before = []
    for start in starts:
        at = bisect_left(firsts, start)
        before.append(" ".join(text[a:min(b, start)] for a, b in words[max(0, at - 2):at]).lower())
    return before


def find_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``base`` and ``maybe``: spans of the usual form and candidates, with their context."""
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        base, maybe = [], []
        for value in batch.column(text).to_pylist():
            value = value or ""
            sure = base_spans(value)
            other = _candidates(value, sure)
            before = iter(_before(value, [start for _, start, _ in sure + other]))
            for out, spans in ((base, sure), (maybe, other)):
                out.append([{"kind": k, "start": a, "end": b, "before": next(before), "value": value[a:b]}
                            for k, a, b in spans])
        span = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("before", pa.string()),
                          ("value", pa.string())])
        return [pa.array(base, pa.list_(span)), pa.array(maybe, pa.list_(span))]

    return add_columns(docs, text, _FOUND, compute)


def _places(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """Rows (before, next, words): distinct places where other text follows a pattern's words, and one count of all words.

    ``next`` is a checksum of the text that follows, so copies of a document add nothing.
    """
    limit_batches(docs)
    named = patterns.select("before").distinct().withColumn("name", F.shiftleft(F.crc32(F.encode("before", "utf-8")), 32))
    may_be_pattern = HashFilter(named, "name", named.count())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count, places = 0, set()
            for text in batch.column(0).to_pylist():
                words = _WORD.findall(text or "")
                count += len(words)
                pairs = [" ".join(pair).lower() for pair in zip(words, words[1:])]
                pairs = [words[0].lower(), *pairs] if words else []
                names = np.array([crc32(pair.encode()) for pair in pairs], np.uint64) << np.uint64(32)
                hits = np.flatnonzero(may_be_pattern(names)).tolist()
                if not hits:
                    continue
                spots = [found.span() for found in _WORD.finditer(text)] + [(len(text), len(text))]
                base = base_spans(text)
                starts = sorted(start for _, start, _ in base + _candidates(text, base))
                for i in hits:
                    end = spots[i][1]
                    at = bisect_left(starts, end)
                    if at == len(starts) or starts[at] > spots[i + 1][0]:
                        places.add((pairs[i], crc32(text[end:end + 24].encode())))
            rows = [(*place, 0) for place in places] + [(None, None, count)]
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(
                zip(*rows), (pa.string(), pa.int64(), pa.int64()))], ["before", "next", "words"])

    return docs.select("text").mapInArrow(scan, "before string, next long, words long").groupBy(
        "before", "next").agg(F.sum("words").alias("words"))


def reliable_patterns(found: DataFrame, docs: DataFrame, min_seeds: int = MIN_SEEDS) -> DataFrame:
    """Patterns (kind, before) that stand in front of identifiers of that kind far more often than chance has it.

    Patterns and candidates are scored in turns until no more are found.  Seeds
    have score 1.  A reliable pattern gives its candidates a little less than the
    mean score of the known values that it precedes, and these then support
    their other patterns, also such without seeds.

    A pattern needs enough support, and the share of that among it and the other
    text that the pattern precedes must be nearer to 1 than to the share of such
    identifiers among all words, on a logarithmic scale.  Unknown candidates are
    not against a pattern; they only take back support that can be chance: one
    number in ten has a valid check digit, and short numbers of any meaning can
    equal a discovered one.  A value counts once per pattern, so copies of a
    document add nothing.
    """
    def edges_of(name: str) -> DataFrame:
        return found.select(F.explode(name).alias("s")).select("s.kind", "s.before", "s.value").filter(
            "before <> ''").distinct()

    pattern = ["kind", "before"]
    seeds = edges_of("base").groupBy(*pattern).agg(F.count("*").alias("seeds"))
    edges = materialize(edges_of("maybe").withColumn("score", F.lit(0.0)))
    # No value scores more than 1, so patterns with fewer values can never have enough support.
    patterns = materialize(edges.groupBy(*pattern).agg(F.count("*").alias("candidates")).join(seeds, pattern, "left").fillna(
        0, ["seeds"]).filter(F.col("seeds") + F.col("candidates") >= min_seeds))
    if patterns.filter(F.col("seeds") >= min_seeds).isEmpty():
        return patterns.filter("false").select(*pattern)
    places = materialize(_places(docs, patterns))
    others = places.filter("before is not null").groupBy("before").agg(F.count("*").alias("others"))
    usual = edges_of("base").select("kind", "value").distinct().groupBy("kind").agg(F.count("*").alias("values")).crossJoin(
        places.filter("before is null").select("words")).select("kind", (F.col("values") / F.col("words")).alias("chance"))
    patterns = materialize(patterns.join(others, "before", "left").fillna(0, ["others"]).join(F.broadcast(usual), "kind"))

    lucky = LUCKY * (F.col("candidates") - F.col("known"))
    support = F.when(F.col("kind") == KINDS.index("card"), F.col("seeds") + F.col("learned") - lucky).otherwise(
        F.col("seeds") + F.greatest(F.col("learned") - lucky, F.lit(0.0)))
    while True:
        learned = edges.filter("score > 0").groupBy(*pattern).agg(F.sum("score").alias("learned"), F.count("*").alias("known"))
        reliable = materialize(patterns.join(learned, pattern, "left").fillna(0, ["learned", "known"])
                               .withColumn("support", support).filter(F.col("support") >= min_seeds)
                               .filter(F.col("support") / (F.col("support") + F.col("others")) >= F.sqrt("chance"))
                               .select(*pattern, ((F.col("seeds") + F.col("learned")) / (F.col("seeds") + F.col("known")))
                                       .alias("mean")))
        new = materialize(edges.filter("score = 0").join(reliable, pattern).groupBy("kind", "value").agg(
            (DAMPING * F.max("mean")).alias("new")))
        if new.isEmpty():
            return reliable.select(*pattern)
        edges = materialize(edges.join(new, ["kind", "value"], "left").select(
            *pattern, "value", F.coalesce("new", "score").alias("score")))


def detect(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (doc_id, base, added): spans (kind, start, end) in code points, end exclusive.

    ``base`` are identifiers of the usual form, ``added`` those that reliable
    patterns discover besides; kinds are numbers in ``KINDS``.  Every row of
    ``docs`` gives one row, a null text counts as empty.
    """
    rows = docs.select(column(id_column).alias("doc_id"), column(text).alias("text"))
    found = materialize(find_spans(rows).drop("text").withColumn("row", F.monotonically_increasing_id()))
    span = F.struct("s.kind", "s.start", "s.end").alias("span")
    added = (found.select("row", F.explode("maybe").alias("s")).select("row", "s.kind", "s.before", span)
             .join(reliable_patterns(found, rows), ["kind", "before"])
             .groupBy("row").agg(F.sort_array(F.collect_list("span")).alias("added")))
    plain = F.transform("base", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.select("row", "doc_id", plain.alias("base")).join(added, "row", "left").select(
        "doc_id", "base", F.coalesce("added", F.array().cast("array<struct<kind:int,start:int,end:int>>")).alias("added"))
