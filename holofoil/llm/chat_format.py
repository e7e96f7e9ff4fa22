"""Chat transcripts as training text, with a loss mask and attachments.

A turn is written as ``<turn>role``, a line end, its content and ``</turn>`` with
another line end.  ``&`` and ``<`` inside texts are escaped, so no text can pass
for a mark of the template, and reading the output back gives the exact texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn>", "</turn>\n"
PART_TYPE = "array<struct<type:string,text:string,ref:string,units:int>>"
# Characters of a block that texts are cut into before spans are taken from them.
BLOCK_CHARS = 1024
# Tokens that one unit of an attachment takes: an image tile, a second of audio, a document page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 800}


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def text_part(text: Column) -> Column:
    """Plain text as the only content part of a turn."""
    none = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), none.cast("string").alias("ref"),
                            none.cast("int").alias("units"))).cast(PART_TYPE)


def _flat(part: Column) -> Column:
    """One part as text: escaped text, or a placeholder such as ``<image/>``."""
    known = part["type"].isin(*TOKENS_PER_UNIT)
    return F.when(known, F.concat(F.lit("<"), part["type"], F.lit("/>"))).otherwise(escaped(F.coalesce(part["text"], F.lit(""))))


def _attachment(part: Column) -> Column:
    rate = F.create_map(*[F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair])
    tokens = F.coalesce(part["units"], F.lit(1)) * F.get(F.map_values(F.map_filter(rate, lambda k, v: k == part["type"])), F.lit(0))
    return F.struct(part["type"].alias("type"), part["ref"].alias("ref"), tokens.alias("tokens"))


def format_chats(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 parts: str = "parts", learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: its text, loss spans and attachments.

    ``parts`` holds a turn's typed content parts (PART_TYPE): texts, images,
    audio and documents.  Attachments become placeholders in order, and
    ``attachments`` lists their references with the tokens they expand to.
    ``loss`` holds (start, length) in characters of each content with
    ``learned_role``.  Turns are ordered by ``turn``, nulls first, and equal ones
    by role and content; null roles, texts and part lists count as empty.
    """
    content = F.array_join(F.transform(F.coalesce(parts, F.array().cast(PART_TYPE)), _flat), "")
    name = F.replace(escaped(F.coalesce(role, F.lit(""))), F.lit("\n"), F.lit("&#10;"))
    rows = turns.select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), name.alias("role"), content.alias("content"),
        F.transform(F.filter(parts, lambda p: p["type"].isin(*TOKENS_PER_UNIT)), _attachment).alias("attachments"))
    rows = rows.withColumn("size", F.length("role") + F.length("content") + len(OPEN) + 1 + len(CLOSE))
    order = Window.partitionBy("conversation").orderBy("turn", "role", "content")
    placed = rows.select(
        "*", F.row_number().over(order).alias("nth"),
        (F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.length("content") - len(CLOSE)).alias("start"))
    lines = F.struct("nth", F.concat(F.lit(OPEN), "role", F.lit("\n"), "content", F.lit(CLOSE)).alias("text"),
                     (F.col("role") == learned_role).alias("learned"), "start", F.length("content").alias("length"),
                     F.coalesce("attachments", F.array().cast("array<struct<type:string,ref:string,tokens:int>>")).alias("attachments"))
    grouped = placed.groupBy("conversation").agg(F.sort_array(F.collect_list(lines)).alias("lines"))
    loss = F.transform(F.filter("lines", lambda t: t["learned"]), lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length")))
    return grouped.select(
        F.col("conversation").alias(conversation), F.array_join("lines.text", "").alias("text"), loss.alias("loss"),
        F.flatten("lines.attachments").alias("attachments"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted conversation: array of struct(role, text), placeholders as they stand."""
    def read(line: Column) -> Column:
        role = F.substring_index(line, "\n", 1)
        content = F.substr(line, F.length(role) + 2)
        name = F.substr(role, F.lit(len(OPEN) + 1))
        return F.struct(unescaped(F.replace(name, F.lit("&#10;"), F.lit("\n"))).alias("role"), unescaped(content).alias("text"))

    return F.transform(F.filter(F.split(text, CLOSE, -1), lambda line: line != ""), read)


def learned_text(text: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between.

    The text is cut into blocks once and each span looks only at the blocks it
    lies in, so the time grows with the length of the text, not with its square.
    """
    def read(blocks: Column) -> Column:
        def span(s: Column) -> Column:
            first, inside = F.floor(s["start"] / BLOCK_CHARS).cast("int"), (s["start"] % BLOCK_CHARS).cast("int")
            near = F.slice(blocks, first + 1, F.floor((inside + s["length"]) / BLOCK_CHARS).cast("int") + 1)
            return unescaped(F.substr(F.array_join(near, ""), inside + 1, s["length"]))

        return F.array_join(F.transform(loss, span), "")

    # A one-element array binds the blocks, which would otherwise be cut again for every span.
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0))
    return F.get(F.transform(F.array(blocks), read), F.lit(0))
