"""Conversations rebuilt from quotations, as in mail and forum archives.

A reply quotes what it answers with ``>`` in front of each line, ``>>`` for what that message had quoted,
and so on. Passages (runs of lines of one quote level, up to an empty line) are normalised and hashed, and so is
each of their lines and sentences, since a reply often quotes only some of these or answers between them. Each
quoted piece is joined to the latest earlier message that has it as its own words, and counts for that message
with its number of words; a passage quoted whole thus counts twice, as a whole and in pieces. The message for which
most counts, at the outermost quote level that can be found, is the parent. Following parents gives each message
its conversation and its depth, and its text is kept without the quotes.

A passage that a third of all messages share ("Thanks!") is a hot key. The search for the latest earlier
message therefore works in blocks of the archive: within a block directly, across blocks on one row per
passage and block.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlayer.llm.tables import stored

BLOCK_BITS = 12
_QUOTE = re.compile(r"\s?((?:>[ \t]?)*)(.*)", re.DOTALL)


def quote_levels(text: str | None) -> list[tuple[int, str]]:
    """The passages of a message with their quote level, 0 for its own words, in order."""
    passages: list[tuple[int, list[str]]] = []
    open_passage = False
    for line in (text or "").split("\n"):
        marks, words = _QUOTE.match(line).groups()
        level = marks.count(">")
        if not words.strip():
            open_passage = False
        elif open_passage and passages[-1][0] == level:
            passages[-1][1].append(words)
        else:
            passages.append((level, [words]))
            open_passage = True
    return [(level, "\n".join(lines)) for level, lines in passages]


def _passages(text: Column) -> Column:
    @F.pandas_udf("array<struct<level: int, text: string>>")
    def parsed(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"level": n, "text": t} for n, t in quote_levels(one)] for one in texts])

    return parsed(text)


def _pieces(placed: DataFrame) -> DataFrame:
    """``place, level, key, words`` of every passage, and of its lines and sentences if it has several."""
    passages = placed.select("place", F.explode("passages").alias("p")).select("place", "p.level", "p.text")
    parts = F.filter(F.split("text", r"\n|(?<=[.!?])\s+"), lambda part: F.trim(part) != "")
    several = F.when(F.size(parts) > 1, F.concat(F.array("text"), parts)).otherwise(F.array("text"))
    plain = F.trim(F.regexp_replace(F.lower("piece"), r"[^\p{L}\p{N}]+", " "))
    pieces = passages.select("place", "level", F.explode(several).alias("piece")).withColumn("plain", plain)
    known = F.when(F.col("plain") == "", F.trim("piece")).otherwise(F.col("plain"))
    return pieces.select("place", "level", F.xxhash64(known).alias("key"), F.size(F.split("plain", " ")).alias("words"))


def _parents(pieces: DataFrame) -> DataFrame:
    """``place, parent``: the message that each replying message answers. ``pieces`` has ``place`` (of the
    message in the archive), ``level``, ``key`` and ``words``."""
    block = F.shiftright("place", BLOCK_BITS)
    own = F.when(F.col("level") == 0, F.col("place"))
    marked = pieces.select("place", "level", "key", "words", block.alias("block"), own.alias("own"))
    earlier = Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    by_block = marked.groupBy("key", "block").agg(F.max("own").alias("last"), F.max("level").alias("quoted"))
    carried = by_block.withColumn("before", F.max("last").over(earlier)).where(F.col("quoted") > 0).select("key", "block", "before")
    in_block = Window.partitionBy("key", "block").orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
    found = (
        marked.withColumn("near", F.max("own").over(in_block))
        .where(F.col("level") > 0)
        .join(carried, ["key", "block"])
        .select("place", "level", "words", F.coalesce("near", "before").alias("parent"))
        .where(F.col("parent").isNotNull())
    )
    votes = found.groupBy("place", "level", "parent").agg(F.sum("words").alias("n"))
    return votes.groupBy("place").agg(F.max_by("parent", F.struct(-F.col("level"), "n", "parent")).alias("parent"))


def _roots(parents: DataFrame) -> DataFrame:
    """``place, root, depth`` of every message that has a parent. Each round doubles how far a message sees."""
    seen = stored(parents.select("place", F.col("parent").alias("root"), F.lit(1).cast("long").alias("depth")), "thread-roots")
    while True:
        above = seen.select(F.col("place").alias("root"), F.col("root").alias("higher"), F.col("depth").alias("more"))
        joined = seen.join(above, "root", "left")
        seen = stored(
            joined.select(
                "place", F.coalesce("higher", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("higher").isNotNull().alias("moved")
            ),
            "thread-roots",
        )
        if seen.where("moved").isEmpty():
            return seen.drop("moved")


def linked_conversations(messages: DataFrame) -> DataFrame:
    """``conversation_id, place, message_id, parent_id, depth, text`` for every row of ``messages``.

    ``messages`` has ``message_id``, ``text`` and ``sent``, by which the archive is ordered (ties by id, then
    text; null first). ``conversation_id`` is the id of the first message of the thread. In order of
    ``place`` a conversation reads so that every message follows the one it answers. ``text`` has no quotes.
    Messages that quote nothing, or nothing that an earlier message wrote, start a conversation. Null texts
    are treated as empty. Rows that repeat an id are messages of their own."""
    rows = messages.select("message_id", "sent", F.col("text").cast("string").alias("text"))
    order = ["sent", "message_id", "text"]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # The id rises from row to row and from partition to partition, and so gives the place in the archive.
    placed = stored(ordered.select(F.monotonically_increasing_id().alias("place"), "message_id", _passages(F.col("text")).alias("passages")), "messages")
    parents = stored(_parents(stored(_pieces(placed), "quoted-pieces")), "parents")
    threads = placed.join(_roots(parents), "place", "left").join(parents, "place", "left")
    ids = placed.select(F.col("place").alias("__place"), "message_id")
    root = ids.select(F.col("__place").alias("__root"), F.col("message_id").alias("conversation_id"))
    parent = ids.select(F.col("__place").alias("__parent"), F.col("message_id").alias("parent_id"))
    own = F.transform(F.filter("passages", lambda p: p["level"] == 0), lambda p: p["text"])
    return (
        threads.join(root, F.coalesce("root", "place") == F.col("__root"))
        .join(parent, F.col("parent") == F.col("__parent"), "left")
        .select("conversation_id", "place", "message_id", "parent_id", F.coalesce("depth", F.lit(0)).alias("depth"), F.array_join(own, "\n\n").alias("text"))
    )
