"""Chat messages with typed parts as one training text per conversation, and back.

A visitor goes through each message's parts: text is kept, and an image, audio clip or document becomes a
placeholder, recorded in order with its reference and the number of tokens that it will take.  Turns are marked by
control strings.  The same strings inside a text are escaped by one backslash, which reading takes away again, so no
text can begin or end a turn.  All steps are Spark column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = "array<struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>>"
SEGMENTS = "array<struct<text:string,loss:boolean>>"
BEGIN, END = "<|im_start|>", "<|im_end|>\n"
PATCH, TOKENS_PER_SECOND, TOKENS_PER_PAGE = 28, 25, 1024


def escaped(text: Column) -> Column:
    """Text in which no control string begins: a backslash enters every ``<|``, and every ``<\\|`` gets one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_part(text: Column) -> Column:
    """The parts of a message that is one text."""
    return F.array(F.named_struct(F.lit("kind"), F.lit("text"), F.lit("text"), text, *[
        F.lit(x) for c in ("ref", "width", "height", "seconds", "pages") for x in (c, None)])).cast(PARTS)


def is_text(part: Column) -> Column:
    return F.coalesce(part["kind"] == "text", F.lit(True))


def expanded_tokens(part: Column) -> Column:
    """Tokens that a part takes in the model's input: image patches, audio frames or document pages; 0 where unknown."""
    size = (F.when(part["kind"] == "image", F.ceil(part["width"] / PATCH) * F.ceil(part["height"] / PATCH))
            .when(part["kind"] == "audio", F.ceil(part["seconds"] * TOKENS_PER_SECOND))
            .when(part["kind"] == "document", part["pages"] * TOKENS_PER_PAGE))
    return F.coalesce(size, F.lit(0)).cast("bigint")


def flattened(parts: Column, loss: Column) -> Column:
    """A message's segments.  Neighbouring texts are joined before escaping, so they form no control string together."""
    def segment(text: Column, learnt: Column) -> Column:
        return F.array(F.struct(text.alias("text"), learnt.alias("loss"))).cast(SEGMENTS)

    def visit(seen: Column, part: Column) -> Column:
        placeholder = F.concat(F.lit("<|"), escaped(part["kind"]), F.lit("|>"))
        closed = F.concat(seen["done"], segment(escaped(seen["open"]), loss), segment(placeholder, F.lit(False)))
        return F.when(is_text(part), F.struct(seen["done"].alias("done"), F.concat(seen["open"], F.coalesce(part["text"], F.lit(""))).alias("open"))
                      ).otherwise(F.struct(closed.alias("done"), F.lit("").alias("open")))

    start = F.struct(F.array().cast(SEGMENTS).alias("done"), F.lit("").alias("open"))
    return F.aggregate(F.coalesce(parts, F.array().cast(PARTS)), start, visit,
                       lambda seen: F.concat(seen["done"], segment(escaped(seen["open"]), loss)))


def format_chats(messages: DataFrame, learnt_role: str = "assistant") -> DataFrame:
    """One row per conversation of ``messages`` (``conv_id``, ``turn``, ``role``, ``parts`` as in ``PARTS``).

    Returns ``conv_id``; ``formatted``, the whole text; ``segments``, its pieces in order, with ``loss`` true for the
    texts of ``learnt_role``; and ``attachments``, one per placeholder in their order, with ``kind``, ``ref``, ``tokens``
    and the message's ``turn``.  Messages follow ``turn``; equal turns follow their role and text, and repeated rows
    stay.  A NULL role, text or list of parts is empty, a NULL ``turn`` comes first, NULL ids form one conversation, and
    an empty table gives no rows.  A conversation is one example, so one row holds all of it, whatever its length.
    """
    role = F.coalesce("role", F.lit(""))
    # A role is one line: its backslashes and line breaks are written as two characters.
    shown = escaped(F.replace(F.replace(role, F.lit("\\"), F.lit("\\b")), F.lit("\n"), F.lit("\\n")))
    fixed = lambda text: F.array(F.struct(text.alias("text"), F.lit(False).alias("loss"))).cast(SEGMENTS)
    attached = F.transform(F.filter("parts", lambda p: ~is_text(p)), lambda p: F.struct(
        p["kind"].alias("kind"), p["ref"].alias("ref"), expanded_tokens(p).alias("tokens"), F.col("turn").alias("turn")))
    turns = messages.select("conv_id", F.struct(
        "turn", role.alias("role"),
        F.concat(fixed(F.concat(F.lit(BEGIN), shown, F.lit("\n"))), flattened(F.col("parts"), role == learnt_role), fixed(F.lit(END))).alias("segments"),
        F.coalesce(attached, F.array()).alias("attachments")).alias("turn"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    rows = whole.select("conv_id", F.flatten("turns.segments").alias("segments"), F.flatten("turns.attachments").alias("attachments"))
    return rows.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments", "attachments")


def read_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation; placeholders stay in the text."""
    turns = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda t: t != "")

    def read(turn: Column) -> Column:
        rest = F.substring(turn, F.lit(len(BEGIN) + 1), F.length(turn))
        line = F.instr(rest, F.lit("\n"))
        role = unescaped(F.substring(rest, F.lit(1), line - 1))
        return F.struct(F.replace(F.replace(role, F.lit("\\n"), F.lit("\n")), F.lit("\\b"), F.lit("\\")).alias("role"),
                        unescaped(F.substring(rest, line + 1, F.length(rest))).alias("text"))

    return F.transform(turns, read)


def read_learnt(segments: Column) -> Column:
    """All text under the loss mask, as it was written."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def chat_digests(chats: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest what they say and what is learnt from them."""
    read = chats.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), read_learnt(F.col("segments")).alias("learnt"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("learnt").cast("bigint").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                       F.length("formatted").cast("bigint").alias("formatted_chars"))
