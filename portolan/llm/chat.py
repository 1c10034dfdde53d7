"""Chat formatting with Spark expressions only.

The turns of a conversation are collected, sorted, and joined into one training
text. Adjacent turns of one role share a block. Every control string that
occurs inside a text is escaped with a backslash after its first two
characters, which is undone exactly when the text is read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, BODY, NEXT, CLOSE = "<|turn|>", "<|text|>", "<|more|>", "<|end|>"
# "<|" starts every control string. A text's own "<", backslashes and "|" get one backslash more.
ESCAPE = (r"<(\\*)\|", r"<$1\\|")
UNESCAPE = (r"<(\\*)\\\|", r"<$1|")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, *ESCAPE)


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, *UNESCAPE)


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``formatted`` text and ``loss_spans`` within it.

    Rows are ordered by ``turn``, then role and text, so ties and repeated rows
    have one order; all of them are kept. A NULL text or role counts as empty,
    NULL turns come first, and rows with a NULL ``conv_id`` form one
    conversation. ``loss_spans`` holds the start (from 0) and length, in code
    points, of each text of ``trained_role``; control strings are outside.
    Columns other than conv_id, turn, role and text are ignored.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    collected = turns.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))).alias("_turns"))
    ordered = collected.select("conv_id", F.concat(
        F.filter("_turns", lambda t: t["turn"].isNull()),
        F.filter("_turns", lambda t: t["turn"].isNotNull())).alias("_turns"))

    def part(t: Column, i: Column) -> Column:
        earlier = F.get(F.col("_turns"), i - 1)
        opens = (i == 0) | (earlier["role"] != t["role"])
        before = F.when(~opens, F.lit(NEXT)).otherwise(F.concat(
            F.when(i == 0, F.lit("")).otherwise(F.lit(CLOSE)), F.lit(OPEN), escape(t["role"]), F.lit(BODY)))
        return F.struct(before.alias("before"), escape(t["text"]).alias("text"), t["role"].alias("role"))

    parts = ordered.select("conv_id", F.transform("_turns", part).alias("_parts"))

    def add_span(state: Column, p: Column) -> Column:
        start = (state["at"] + F.length(p["before"])).cast("long")
        length = F.length(p["text"]).cast("long")
        spans = F.when(p["role"] == trained_role, F.concat(
            state["spans"], F.array(F.struct(start.alias("start"), length.alias("length"))))).otherwise(state["spans"])
        return F.struct((start + length).alias("at"), spans.alias("spans"))

    none = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans"))
    return parts.select(
        "conv_id",
        F.concat(F.array_join(F.transform("_parts", lambda p: F.concat(p["before"], p["text"])), ""),
                 F.lit(CLOSE)).alias("formatted"),
        F.aggregate("_parts", none, add_span, lambda s: s["spans"]).alias("loss_spans"))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of role and text, as they were before formatting."""
    blocks = F.filter(F.split(formatted, r"<\|turn\|>"), lambda block, i: i > 0)

    def turns(block: Column) -> Column:
        head_and_body = F.split(block, r"<\|text\|>")
        body = F.regexp_replace(head_and_body[1], r"<\|end\|>$", "")
        return F.transform(F.split(body, r"<\|more\|>"), lambda t: F.struct(
            unescape(head_and_body[0]).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def format_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and digest what is read back from the formatted text and its loss spans."""
    formatted = format_conversations(turns)
    back = formatted.select(
        "conv_id", F.length("formatted").cast("long").alias("formatted_chars"), parse_turns(F.col("formatted")).alias("_turns"),
        F.array_join(F.transform("loss_spans", lambda s: unescape(F.substring(
            F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int")))), "").alias("_trained"))
    return back.select(
        "conv_id", F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("_turns", lambda t: F.concat(
            t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("_trained").cast("long").alias("loss_chars"), F.sha2("_trained", 256).alias("loss_sha256"),
        "formatted_chars")
