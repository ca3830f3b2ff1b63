r"""Conversations as training text, from messages of typed content parts.

A turn is written as `<turn>role<text>content</turn>`. Text parts stand as they
are; an image, audio or document part becomes the placeholder `<image>`,
`<audio>` or `<document>`. The n-th placeholder belongs to the n-th attachment
recorded beside the text, with the number of tokens that it takes once expanded.

A control string inside a text gets a backslash after its `<`, one that already
has backslashes gets one more. So texts can't forge turns, and reading the text
back restores them exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKENS_PER_UNIT = {"image": 576, "audio": 25, "document": 1000}
"""Tokens of an image tile, a second of audio and a document page."""

TRAINED_ROLE = "assistant"

_ATTACHMENTS = "|".join(TOKENS_PER_UNIT)
_CONTROLS = rf"(?=(?:/?turn|text|{_ATTACHMENTS})>)"
_END = "</turn>"
_PART = "struct<type:string,text:string,ref:string,units:bigint>"


def escaped(text: Column) -> Column:
    """The text with its control strings made harmless."""
    return F.regexp_replace(text, rf"(<\\*){_CONTROLS}", r"$1\\")


def unescaped(text: Column) -> Column:
    """The inverse of `escaped`."""
    return F.regexp_replace(text, rf"(<\\*)\\{_CONTROLS}", "$1")


def text_messages(messages: DataFrame) -> DataFrame:
    """Plain messages (`conv_id, turn, role, text`) as messages with one text part each."""
    part = F.struct(F.lit("text"), F.coalesce("text", F.lit("")), F.lit(None), F.lit(None)).cast(_PART)
    return messages.select("conv_id", "turn", "role", F.array(part).alias("parts"))


def _content(parts: Column) -> Column:
    """Visits the parts in order; texts that touch are escaped together."""
    start = F.struct(F.lit("").alias("done"), F.lit("").alias("open"))

    def visit(state: Column, part: Column) -> Column:
        placeholder = F.concat(state["done"], escaped(state["open"]), F.lit("<"), part["type"], F.lit(">"))
        attached = part["type"].isin(list(TOKENS_PER_UNIT))
        return F.struct(
            F.when(attached, placeholder).otherwise(state["done"]).alias("done"),
            F.when(attached, F.lit("")).otherwise(F.concat(state["open"], F.coalesce(part["text"], F.lit("")))).alias("open"),
        )

    return F.aggregate(parts, start, visit, lambda s: F.concat(s["done"], escaped(s["open"])))


def _attachments(parts: Column) -> Column:
    """References and expanded token counts of the attachments, in order."""
    tokens = F.create_map(*(F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair))
    attached = F.filter(parts, lambda p: p["type"].isin(list(TOKENS_PER_UNIT)))
    return F.transform(
        attached,
        lambda p: F.struct(
            p["type"].alias("type"), p["ref"].alias("ref"), (tokens[p["type"]] * F.coalesce(p["units"], F.lit(1))).alias("tokens")
        ),
    )


def format_conversations(messages: DataFrame, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """One row for each conversation: `conv_id, formatted, loss_spans, attachments, attachment_tokens`.

    `messages` has `conv_id, turn, role, parts`; a part has `type, text, ref, units`
    (image tiles, seconds or pages; null is 1). Parts of another type count as text.
    Turns are ordered by `turn`, null first; equal ones by role and content, and
    repeated rows stay. A null role, text or list of parts is empty.

    `loss_spans` marks the trained role's content: for each such turn its number from
    0, and the span's first character (from 1) and length within the turn. The
    conversation's text is built whole, so it must fit one row (2 GB).
    """
    parts = F.coalesce(F.col("parts"), F.array().cast(f"array<{_PART}>"))
    role = F.coalesce(F.col("role"), F.lit(""))
    head = F.concat(F.lit("<turn>"), escaped(role), F.lit("<text>"))
    turns = messages.select(
        "conv_id", "turn", role.alias("role"), head.alias("head"), _content(parts).alias("content"), _attachments(parts).alias("attachments")
    )
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "content", "head", "attachments")), _before)
    loss = F.filter(
        F.transform(
            "turns",
            lambda t, i: F.struct(
                i.alias("turn"),
                (F.length(t["head"]) + 1).alias("start"),
                F.length(t["content"]).alias("length"),
                (t["role"] == trained_role).alias("trained"),
            ),
        ),
        lambda s: s["trained"],
    )
    return (
        turns.groupBy("conv_id")
        .agg(ordered.alias("turns"))
        .select(
            "conv_id",
            F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["content"], F.lit(_END))), "").alias("formatted"),
            F.transform(loss, lambda s: s.dropFields("trained")).alias("loss_spans"),
            F.flatten(F.transform("turns", lambda t: t["attachments"])).alias("attachments"),
        )
        .withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]))
    )


def _before(a: Column, b: Column) -> Column:
    """Order of two turns: by number with null first, then role, then content."""
    x, y = (F.struct(t["turn"].isNotNull(), t["turn"], t["role"], t["content"]) for t in (a, b))
    return F.when(x < y, -1).when(x > y, 1).otherwise(0)


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Reads the output of `format_conversations` back: `conv_id, turns, loss_text`.

    `turns` has each turn's role and text, `loss_text` the trained text, both without placeholders.
    """
    chunks = F.split("formatted", _END)
    chunks = F.slice(chunks, F.lit(1), F.size(chunks) - 1)

    def plain(content: Column) -> Column:
        return F.array_join(F.transform(F.split(content, f"<(?:{_ATTACHMENTS})>"), unescaped), "")

    def turn(chunk: Column) -> Column:
        halves = F.split(chunk, "<text>", 2)
        return F.struct(unescaped(F.substring(halves[0], F.lit(len("<turn>") + 1), F.length(chunk))).alias("role"), plain(halves[1]).alias("text"))

    return formatted.withColumn("chunks", chunks).select(
        "conv_id",
        F.transform("chunks", turn).alias("turns"),
        F.array_join(
            F.transform("loss_spans", lambda s: plain(F.substring(F.get("chunks", s["turn"]), s["start"], s["length"]))), ""
        ).alias("loss_text"),
        "formatted",
    )


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Formats plain messages, reads the result back and digests it.

    `conv_id, n_turns, turns_sha256` (role and text of each turn, each with a line
    break after it), `loss_chars, loss_sha256` (the trained text), `formatted_chars`.
    """
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_conversations(format_conversations(text_messages(messages))).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
