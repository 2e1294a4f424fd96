"""Conversations in reply order from messages that quote each other.

A message may quote others by lines that start with >, one more > for each level.
Lines of one level in a row are a passage.  Quoted passages, their paragraphs and
their lines are normalised and hashed, and joined to the message that first said
them: in the same conversation if it is there, else anywhere.  A passage comes from
the message that most of it leads to, so a quote may leave out any paragraphs or
lines.  The first quote of the outermost level tells what a message replies to.
Following replies up to their start gives each message its conversation and its
depth there.  Passages that link are gone from the text, with the line that
introduces them; lines that start with > but quote no known message stay.

Everything is DataFrame functions.  Each hash has one original, found by partial
aggregation, so a passage quoted by very many messages is joined many to one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskbook.llm.corpus import written

# One class of characters, so that a line of very many marks is read without recursion.
MARKS = r"^[ \t>]*>"
# The line by which mail programs introduce a quote.
INTRODUCTION = r"(?m)^On .{1,200} wrote:[ \t]*$"
_BREAK = "\u0001"


def _level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), r"[ \t]", ""))


def passages(text: Column) -> Column:
    """The text cut where the quote level changes; joined by line ends it is whole again."""
    lines = F.split(F.translate(text, _BREAK, ""), "\n")
    levels_before = F.concat(F.array(F.lit(-1)), F.transform(lines, _level))
    # The level after the last line meets no line; joining leaves that null out.
    cut = F.zip_with(lines, levels_before, lambda x, before: F.when(_level(x) != before, F.concat(F.lit(_BREAK), x)).otherwise(x))
    return F.split(F.substr(F.array_join(cut, "\n"), F.lit(2)), "\n" + _BREAK)


def normalised(text: Column) -> Column:
    """Lower case, any white space as one space, trimmed."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def _parts(passage: Column) -> Column:
    """A passage, its paragraphs and its lines, normalised, each once, without
    quote marks and introductions."""
    said = F.regexp_replace(F.regexp_replace(passage, "(?m)" + MARKS + " ?", ""), INTRODUCTION, "")
    parts = F.concat(F.array(said), F.split(said, r"\n\s*\n"), F.split(said, "\n"))
    return F.array_distinct(F.filter(F.transform(parts, normalised), lambda x: x != ""))


def quoted_passages(messages: DataFrame) -> DataFrame:
    """id, level (1 for the outermost) and place of every quoted passage, with hash
    and size of each of its parts and the sizes' total."""
    out = (messages.select("id", F.posexplode("passages").alias("place", "passage")).withColumn("level", _level(F.col("passage"))).where("level > 0")
           .select("id", "level", "place", _parts(F.col("passage")).alias("parts")))
    total = F.aggregate("parts", F.lit(0), lambda size, part: size + F.length(part))
    return (out.select("id", "level", "place", total.alias("total"), F.explode("parts").alias("part"))
            .select("id", "level", "place", "total", F.length("part").alias("size"), F.md5(F.col("part").cast("binary")).alias("hash")))


def originals(messages: DataFrame) -> DataFrame:
    """conv_id, hash, first: the first message of a conversation to say a passage
    (a stretch between quotes, a paragraph or line of it, or all it says itself)."""
    own = F.filter("passages", lambda x: _level(x) == 0)
    whole = normalised(F.regexp_replace(F.array_join(own, "\n"), INTRODUCTION, ""))
    said = F.array_distinct(F.concat(F.flatten(F.transform(own, _parts)), F.array(whole)))
    rows = messages.select("id", F.explode(said).alias("passage")).where("passage <> ''")
    return rows.groupBy("id.conv_id", F.md5(F.col("passage").cast("binary")).alias("hash")).agg(F.min("id").alias("first"))


def link_quotations(messages: DataFrame) -> DataFrame:
    """Per message its place in the reply-ordered conversation.

    `messages` has conv_id, turn, role, text.  Returned: conv_id, turn, role,
    content (without the quotes that link), reply_to (id of the message it answers, or null),
    root (id of the conversation's first message), depth, n_quotes, n_linked, and
    chat, the message as JSON with role and content.  Sorted by root, depth and
    id, a conversation's messages come after what they answer.

    A message answers only messages before it, by conv_id and turn.  Null texts
    have empty content; the character U+0001 is left out.  Rows that repeat a conv_id and turn are one message
    where they are quoted, and each keeps its row.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), "\r\n?", "\n")
    messages = written(messages.select(F.struct("conv_id", "turn").alias("id"), "role", passages(text).alias("passages")), "messages")
    said = written(originals(messages), "originals")
    anywhere = said.groupBy("hash").agg(F.min("first").alias("anywhere"))
    quotes = quoted_passages(messages)
    linked = (quotes.join(said.select("conv_id", "hash", F.col("first").alias("near")), (quotes.id.conv_id == said.conv_id) & (quotes.hash == said.hash), "left")
              .select("id", "level", "place", "total", "size", quotes.hash, "near").join(anywhere, "hash", "left"))
    near = F.coalesce(F.col("near") < F.col("id"), F.lit(False))
    source = F.when(near, F.col("near")).when(F.col("anywhere") < F.col("id"), F.col("anywhere"))
    votes = linked.withColumn("source", source).withColumn("far", ~near).groupBy("id", "level", "place", "total", "far", "source").agg(F.sum("size").alias("agreed"))
    # A stray line that other conversations have too says nothing: from there most of the
    # passage must come, as a whole, in paragraphs or in lines.
    counts = F.col("source").isNotNull() & (~F.col("far") | (3 * F.col("agreed") >= F.col("total")))
    quoted = (votes.groupBy("id", "level", "place").agg(F.min(F.when(counts, F.struct("far", (-F.col("agreed")).alias("order"), "source"))).alias("best"))
              .select("id", "level", "place", F.col("best.source").alias("source")))
    replies = (quoted.groupBy("id")
               .agg(F.min(F.when(F.col("source").isNotNull(), F.struct("level", "place", "source"))).alias("answers"), F.count("*").alias("n_quotes"), F.count("source").alias("n_linked"),
                    F.collect_set(F.when(F.col("source").isNotNull(), F.col("place"))).alias("linked")))
    replies = written(replies.select("id", F.col("answers.source").alias("reply_to"), "n_quotes", "n_linked", "linked"), "replies")

    # Each round doubles how far up a message looks, until all see their root.
    above = replies.where("reply_to IS NOT NULL").select("id", F.col("reply_to").alias("root"), F.lit(1).cast("long").alias("depth"))
    while True:
        above = written(above, "replies-above")
        further = above.select(F.col("id").alias("root"), F.col("root").alias("higher"), F.col("depth").alias("more"))
        if above.join(further, "root", "left_semi").isEmpty():
            break
        above = above.join(further, "root", "left").select("id", F.coalesce("higher", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"))

    def kept(passage: Column, place: Column) -> Column:
        introduces = F.array_contains("linked", place + 1) & (_level(passage) == 0)
        own = F.when(introduces, F.regexp_replace(passage, r"(^|\n)On .{1,200} wrote:\s*$", "")).otherwise(passage)
        return F.when(~F.array_contains("linked", place), own)

    rest = F.regexp_replace(F.array_join(F.transform("passages", kept), "\n"), r"\n{3,}", "\n\n")
    content = F.when(F.col("n_linked") > 0, F.regexp_replace(rest, r"^\s+|\s+$", "")).otherwise(F.array_join("passages", "\n"))
    return (messages.join(replies, "id", "left").withColumn("content", content).join(above, "id", "left")
            .select("id.conv_id", "id.turn", "role", "content", "reply_to", F.coalesce("root", "id").alias("root"), F.coalesce("depth", F.lit(0)).alias("depth"),
                    F.coalesce("n_quotes", F.lit(0)).alias("n_quotes"), F.coalesce("n_linked", F.lit(0)).alias("n_linked"), F.to_json(F.struct("role", "content")).alias("chat")))
