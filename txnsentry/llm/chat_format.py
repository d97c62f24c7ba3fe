r"""Chat transcripts as training text, with typed content parts and a loss mask.

A turn's content is an array of parts (``PART_TYPE``).  A visitor, one function
per kind of part, turns each into text or into a numbered placeholder, records
what the placeholder stands for, and says how many tokens it takes once it is
expanded.  A turn then reads

    <turn assistant>
    text of the turn</turn>

Control strings inside texts are quoted by one backslash after their ``<``
(``</turn>`` becomes ``<\/turn>``, ``<\/turn>`` becomes ``<\\/turn>``), so reading
back takes one away and returns the very same text.  All work is done by
built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_TYPE = "struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"

PATCH_PIXELS = 28            # an image takes one token for each patch of this width and height
AUDIO_TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 256

_CONTROL = r"(/?turn|image \d|audio \d|document \d)"
_END = "</turn>\n"


def quote(text: Column) -> Column:
    """Mark control strings inside a text as plain text."""
    return F.regexp_replace(text, r"<(\\*)" + _CONTROL, r"<$1\\$2")


def unquote(text: Column) -> Column:
    """The exact inverse of ``quote``."""
    return F.regexp_replace(text, r"<\\(\\*)" + _CONTROL, "<$1$2")


def _quote_role(role: Column) -> Column:
    for plain, quoted in (("%", "%25"), (">", "%3E"), ("\n", "%0A")):
        role = F.replace(role, F.lit(plain), F.lit(quoted))
    return role


def _unquote_role(role: Column) -> Column:
    for plain, quoted in (("\n", "%0A"), (">", "%3E"), ("%", "%25")):
        role = F.replace(role, F.lit(quoted), F.lit(plain))
    return role


def _visited(shown: Column, tokens: Column, part: Column, attached: bool) -> Column:
    return F.struct(shown.alias("shown"), F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens"),
                    F.lit(attached).alias("attached"), part["kind"].alias("kind"), part["ref"].alias("ref"))


def _visit_text(part: Column, number: Column) -> Column:
    return _visited(F.coalesce(part["text"], F.lit("")), F.lit(0), part, False)


def _placeholder(kind: str, number: Column) -> Column:
    return F.concat(F.lit(f"<{kind} "), number.cast("string"), F.lit(">"))


def _visit_image(part: Column, number: Column) -> Column:
    across, down = (F.ceil(part[side] / F.lit(PATCH_PIXELS)) for side in ("width", "height"))
    return _visited(_placeholder("image", number), across * down, part, True)


def _visit_audio(part: Column, number: Column) -> Column:
    return _visited(_placeholder("audio", number), F.ceil(part["seconds"] * AUDIO_TOKENS_PER_SECOND), part, True)


def _visit_document(part: Column, number: Column) -> Column:
    return _visited(_placeholder("document", number), part["pages"] * TOKENS_PER_PAGE, part, True)


VISITORS: dict[str, Callable[[Column, Column], Column]] = {
    "text": _visit_text, "image": _visit_image, "audio": _visit_audio, "document": _visit_document}


def visit_parts(parts: Column) -> Column:
    """Each part as ``struct<shown, tokens, attached, kind, ref>``; a part of another or no kind counts as text.

    Placeholders are numbered by their part's place in the turn, from 1.
    """
    def visit(part: Column, index: Column) -> Column:
        chosen = _visit_text(part, index + 1)
        for kind, visitor in VISITORS.items():
            chosen = F.when(part["kind"] == kind, visitor(part, index + 1)).otherwise(chosen)
        return chosen

    return F.transform(F.coalesce(parts, F.array().cast(f"array<{PART_TYPE}>")), visit)


def flatten_parts(seen: Column) -> Column:
    """One text from visited parts.

    Neighbouring texts are joined before they are quoted: a control string may
    begin in one and end in the next.
    """
    start = F.struct(F.lit("").alias("done"), F.lit("").alias("open"))
    joined = F.aggregate(seen, start, lambda state, part: F.when(part["attached"], F.struct(
        F.concat(state["done"], quote(state["open"]), part["shown"]).alias("done"), F.lit("").alias("open"),
    )).otherwise(F.struct(state["done"].alias("done"), F.concat(state["open"], part["shown"]).alias("open"))))
    return F.concat(joined["done"], quote(joined["open"]))


def text_parts(text: Column) -> Column:
    """The content array of a plain text turn."""
    return F.array(F.struct(
        F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
        F.lit(None).cast("int").alias("width"), F.lit(None).cast("int").alias("height"),
        F.lit(None).cast("double").alias("seconds"), F.lit(None).cast("int").alias("pages")))


def format_chats(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, parts_col: str,
                 learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: ``formatted`` text, loss mask and attachments.

    ``loss_mask`` lists ``struct<start, length>`` in characters of ``formatted``,
    one for each turn of the role ``learn_from`` (its text without the markers).
    ``attachments`` lists ``struct<turn, part, kind, ref, tokens>``;
    ``expanded_tokens`` is their sum.  Turns go by ``turn_col``, null first;
    turns of the same number by role and text, so repeated rows are all kept in
    a fixed order.  Null roles and contents count as empty.  A null conversation
    id is a conversation of its own.  No turns give no rows.
    """
    visited = turns.select(
        F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"), visit_parts(F.col(parts_col)).alias("seen"))
    row = F.struct(
        "turn", "role",
        flatten_parts(F.col("seen")).alias("text"),
        F.filter(F.transform("seen", lambda p, i: F.struct(
            (i + 1).alias("part"), p["kind"].alias("kind"), p["ref"].alias("ref"),
            p["tokens"].alias("tokens"), p["attached"].alias("attached"))), lambda p: p["attached"]).alias("attached"))
    chats = visited.select("conv_id", row.alias("row")).groupBy("conv_id").agg(
        F.sort_array(F.collect_list("row")).alias("rows"))
    head = lambda r: F.concat(F.lit("<turn "), _quote_role(r["role"]), F.lit(">\n"))
    chats = chats.withColumn("pieces", F.transform("rows", lambda r: F.struct(
        head(r).alias("head"), r["text"].alias("text"), (r["role"] == learn_from).alias("learn"))))
    # Walk the turns once, carrying the number of characters before each.
    start = F.struct(F.lit(0).cast("long").alias("at"),
                     F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans"))

    def advance(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.char_length(piece["head"])
        length = F.char_length(piece["text"]).cast("long")
        span = F.array(F.struct(begin.alias("start"), length.alias("length")))
        return F.struct((begin + length + len(_END)).alias("at"),
                        F.when(piece["learn"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return chats.select(
        "conv_id",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["text"], F.lit(_END))), "").alias("formatted"),
        F.aggregate("pieces", start, advance)["spans"].alias("loss_mask"),
        F.flatten(F.transform("rows", lambda r: F.transform(r["attached"], lambda p: F.struct(
            r["turn"].alias("turn"), p["part"].alias("part"), p["kind"].alias("kind"),
            p["ref"].alias("ref"), p["tokens"].alias("tokens"))))).alias("attachments"),
    ).withColumn("expanded_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as ``array<struct<role, text>>``, placeholders left in place."""
    blocks = F.split(formatted, _END)
    return F.transform(F.slice(blocks, 1, F.size(blocks) - 1), lambda block: F.struct(
        _unquote_role(F.regexp_extract(block, r"\A<turn ([^>]*)>\n", 1)).alias("role"),
        unquote(F.regexp_replace(block, r"\A<turn [^>]*>\n", "")).alias("text")))


def masked_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, in order and with nothing between."""
    return F.array_join(F.transform(loss_mask, lambda span: unquote(F.substring(
        formatted, (span["start"] + 1).cast("int"), span["length"].cast("int")))), "")
