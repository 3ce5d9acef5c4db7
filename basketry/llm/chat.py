"""Chat formatting with Spark expressions only.

A conversation becomes one string: turns in order, neighbours of one role in one
block, every text escaped so that it cannot hold a control string, and a loss
mask that covers the assistant's words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.rows import column

OPEN, CLOSE, NEXT = "<turn ", "</turn>\n", "<next>"
HEADER_END = ">\n"
LEARNED_ROLE = "assistant"
_ESCAPES = (("\\", "\\b"), ("<", "\\l"), (">", "\\g"))


def escape(text: Column) -> Column:
    """The text without ``<`` and ``>``, which only control strings hold."""
    for plain, coded in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(coded))
    return text


def unescape(text: Column) -> Column:
    for plain, coded in reversed(_ESCAPES):
        text = F.replace(text, F.lit(coded), F.lit(plain))
    return text


def _merge(turns: Column) -> Column:
    """Blocks (role, texts) of neighbours with the same role."""
    none = F.array().cast("array<struct<role:string,texts:array<string>>>")

    def add(blocks: Column, turn: Column) -> Column:
        last = F.try_element_at(blocks, F.lit(-1))
        longer = F.struct(last["role"].alias("role"), F.array_append(last["texts"], turn["text"]).alias("texts"))
        fresh = F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))
        return F.when(last["role"] == turn["role"],
                      F.concat(F.slice(blocks, F.lit(1), F.size(blocks) - 1), F.array(longer))) \
            .otherwise(F.concat(blocks, F.array(fresh)))

    return F.aggregate(turns, none, add)


def _pieces(block: Column) -> Column:
    """A block's strings in order, each with whether it is learned."""
    learned = block["role"] == LEARNED_ROLE

    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    texts = F.flatten(F.transform(block["texts"], lambda text, i: F.array(
        piece(F.when(i == 0, F.concat(F.lit(OPEN), escape(block["role"]), F.lit(HEADER_END))).otherwise(F.lit(NEXT)),
              F.lit(False)),
        piece(escape(text), learned))))
    return F.concat(texts, F.array(piece(F.lit(CLOSE), F.lit(False))))


def _spans(pieces: Column) -> Column:
    """Where the learned pieces lie in the joined string, in code points."""
    start = F.struct(F.lit(0).cast("long").alias("at"),
                     F.array().cast("array<struct<start:bigint,end:bigint>>").alias("spans"))

    def add(state: Column, piece: Column) -> Column:
        end = state["at"] + F.length(piece["text"])
        span = F.struct(state["at"].alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(piece["loss"], F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    return F.aggregate(pieces, start, add, lambda state: state["spans"])


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    ``turns`` holds conv_id, turn, role and text.  Turns are ordered by number
    (null first), then role and text, so repeated numbers have one order; a null
    role or text counts as empty, and a null conv_id is a conversation.  Spans are code
    points of ``formatted``, end exclusive, one for each assistant turn.
    """
    turn = F.struct(column("turn").alias("turn"), F.coalesce(column("role"), F.lit("")).alias("role"),
                    F.coalesce(column("text"), F.lit("")).alias("text"))
    chats = turns.groupBy(column("conv_id").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    chats = chats.select("conv_id", F.flatten(F.transform(_merge(F.col("turns")), _pieces)).alias("pieces"))
    return chats.select("conv_id", F.array_join(F.col("pieces.text"), "").alias("formatted"),
                        _spans(F.col("pieces")).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation holds."""
    blocks = F.filter(F.split(formatted, CLOSE), lambda block: block != "")

    def turns(block: Column) -> Column:
        role = F.substring_index(F.substring(block, len(OPEN) + 1, 1 << 30), HEADER_END, 1)
        body = F.substring(block, F.length(role) + len(OPEN) + len(HEADER_END) + 1, F.lit(1 << 30))
        return F.transform(F.split(body, NEXT), lambda text: F.struct(
            unescape(role).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def read_learned(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(
        formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")
