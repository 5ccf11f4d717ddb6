"""Conversations from messages that quote each other.

Replies repeat what they answer behind ``>`` marks, once more for each level.
What a message quotes at the first level was written by the message it answers,
and what it quotes below that was quoted there.  So a message is known by its
whole text together with its quotes, and by parts of these.  Hashes of them are
joined to the hashes of what replies quote.

The latest earlier writer of each part is a candidate.  Those that also quoted
what the reply quotes further down come first, then whole passages before runs
of lines.  Most replies quote all that stood in the message they answer; only
the others are looked up by parts.  If no message of a level is known, the next level names an earlier
message of the conversation.  Linked messages form a conversation, which is
given in the order of sending and without the quotes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.llm import corpus
from chatlens.sources.store import cut_lineage

MARKS = r"^[ \t]*((?:>[ \t]?)*)(.*)$"
# Lines such as "On Monday Ann wrote:" that introduce a quote.
INTRODUCTION = r"(?i)^(on|am|le|el)\b.*(wrote|schrieb|écrit|escribió)\b.*:\s*$"

# Rank of a whole passage among runs of lines, which rank by their length.
WHOLE = 1 << 30
PART = "array<struct<part: bigint, quoted: boolean, known: boolean, level: int, depth: int, run: int>>"


def _hash(*parts: object) -> int:
    return int.from_bytes(blake2b(repr(parts).encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def passages(text: str | None) -> list[list[str]]:
    """The lines of a text by quote level, without blank lines and introductions."""
    levels: list[list[str]] = [[]]
    for line in re.split(r"\r?\n", text or ""):
        marks, words = re.match(MARKS, line, re.DOTALL).groups()
        level = marks.count(">")
        if words.strip() and not re.search(INTRODUCTION, words):
            levels.extend([] for _ in range(level + 1 - len(levels)))
            levels[level].append(" ".join(words.lower().split()))
    return levels


def passage_wholes(levels: list[list[str]]) -> Iterator[tuple[int, int, int]]:
    """The hashes of the first passage, the first two, and so on."""
    whole = 0
    for depth, lines in enumerate(levels, 1):
        whole = _hash("whole", whole, lines)
        yield whole, depth, WHOLE


def passage_parts(levels: list[list[str]], every: bool) -> Iterator[tuple[int, int, int]]:
    """Hashes by which the writer of the first passage is known, who quoted the others.

    Each comes with the number of levels it covers and its rank.  Without
    ``every``, only one, two, four and so on levels are taken together.
    """
    yield from (whole for whole in passage_wholes(levels) if every or not whole[1] & (whole[1] - 1))
    runs, length = [_hash("line", line) for line in levels[0]], 1
    if len(levels) > 1:
        first, below = _hash(levels[0]), _hash(levels[1])
        yield from ((_hash("above", first, line), 2, WHOLE - 1) for line in set(levels[1]))
        yield from ((_hash("below", line, below), 2, 1) for line in set(runs))
    while runs:
        yield from ((run, 1, length) for run in set(runs))
        runs = [_hash("run", a, b) for a, b in zip(runs, runs[length:])]
        length *= 2


def message_parts(text: str | None) -> list[tuple[int, bool, bool, int, int, int]]:
    """What a message is known by, and by what it names the messages it quotes."""
    levels = passages(text)
    parts = []
    for level, lines in enumerate(levels):
        if lines:
            last = level == len(levels) - 1
            parts += [(part, level > 0, last or depth > 1, level, depth, run)
                      for part, depth, run in passage_parts(levels[level:], level < 2)]
    return parts


def message_wholes(text: str | None) -> list[tuple[int, bool, bool, int, int, int]]:
    """As ``message_parts``, with nothing but the best one for what a message quotes."""
    levels = passages(text)
    own = [(part, False, True, 0, depth, run) for part, depth, run in passage_wholes(levels)] if levels[0] else []
    quoted = [(part, True, True, 1, depth, run) for part, depth, run in passage_wholes(levels[1:])] if levels[1:] and levels[1] else []
    return own + quoted[-1:]


def quoted_lines(text: Column) -> Column:
    """The lines of a text, each with its quote level and without the marks."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), r"\r?\n"), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 1), "[^>]", "")).alias("level"),
        F.regexp_extract(line, MARKS, 2).alias("line")))


def conversation_starts(parents: DataFrame) -> DataFrame:
    """The message at the start of every reply's conversation: ``message_id``, ``start``.

    A reply takes over what the message above it has found, which doubles its
    reach each time.  The number of rounds grows with the logarithm of the
    longest chain of replies, and finished replies take no further part.
    """
    links = parents.select("message_id", F.col("parent_id").alias("start"))
    replies = links.select(F.col("message_id").alias("start"), F.lit(True).alias("open"))
    links = cut_lineage(links.join(replies, "start", "left")
                        .select("message_id", "start", F.coalesce("open", F.lit(False)).alias("open")))
    while not links.where("open").isEmpty():
        above = links.select(F.col("message_id").alias("start"), F.col("start").alias("next"), F.col("open").alias("still"))
        moved = links.where("open").join(above, "start").select("message_id", F.col("next").alias("start"), F.col("still").alias("open"))
        links = cut_lineage(links.where("not open").union(moved))
    return links.drop("open")


def latest_writers(lines: DataFrame) -> DataFrame:
    """The quoted rows of ``lines`` with the latest earlier writer of each as ``parent_id``.

    ``lines`` has ``message_id``, ``sent``, ``quoted`` and ``line``; other
    columns stay.  A line that very many messages hold covers several ranges,
    and each range learns the last writer before it.
    """
    lines = corpus.in_ranges(lines, ["line", "sent", "message_id"], "quoted-lines")
    earlier = Window.unboundedPreceding, -1
    # A message's quotes stand before its own lines, so it never answers itself.
    inside = Window.partitionBy("line", "range").orderBy("sent", "message_id", F.desc("quoted")).rowsBetween(*earlier)
    ends = lines.groupBy("line", "range").agg(
        F.max_by("message_id", F.when(~F.col("quoted"), F.struct("sent", "message_id"))).alias("writer"))
    ranges = Window.partitionBy("line").orderBy("range").rowsBetween(*earlier)
    before = ends.select("line", "range", F.last("writer", ignorenulls=True).over(ranges).alias("before")).where("before is not null")
    writer = F.last(F.when(~F.col("quoted"), F.col("message_id")), ignorenulls=True).over(inside)
    # One row per range boundary at most, so the rows are safe to broadcast.
    return (lines.withColumn("writer", writer).where("quoted").join(F.broadcast(before), ["line", "range"], "left")
            .withColumn("parent_id", F.coalesce("writer", "before")).where("parent_id is not null"))


def conversations(messages: DataFrame) -> DataFrame:
    """Links replies to what they quote and orders the conversations.

    ``messages`` has ``message_id`` (distinct), ``sent`` (sortable) and
    ``text``.  Returns ``conversation_id`` (the id of the message that starts
    it), ``position`` from 0, ``message_id``, ``parent_id`` and ``text``
    without quotes.  A message that quotes nothing known starts a
    conversation.  Null and blank texts stay as empty messages; rows with a
    null id are left out; of rows that share an id the first by ``sent`` and
    ``text`` counts.  Lines are compared in lower case, with white space
    collapsed.
    """
    first = Window.partitionBy("message_id").orderBy("sent", "text")
    rows = (messages.select("message_id", "sent", "text").where("message_id is not null")
            .withColumn("copy", F.row_number().over(first)).where("copy = 1"))
    rows = cut_lineage(rows.drop("copy"))
    own = F.filter(quoted_lines(F.col("text")), lambda x: (x["level"] == 0) & ~x["line"].rlike(INTRODUCTION))

    def parts(of, messages: DataFrame) -> DataFrame:
        listed = F.pandas_udf(lambda texts: pd.Series([of(text) for text in texts], dtype="object"), PART)
        return messages.select("message_id", "sent", F.inline(listed("text"))).withColumnRenamed("part", "line")

    parents = cut_lineage(latest_writers(parts(message_wholes, rows)).select("message_id", "parent_id"))
    quoted = cut_lineage(parts(message_parts, rows.join(parents, "message_id", "left_anti")).where("quoted"))
    if not quoted.isEmpty():
        written = parts(message_parts, rows).where("not quoted").join(quoted.select("line").distinct(), "line", "left_semi")
        votes = (latest_writers(quoted.unionByName(written))
                 .groupBy("message_id", "parent_id", "known", "level", "depth", "run").count())
        best = F.struct("known", -F.col("level"), "depth", "run", "count", "parent_id")
        parents = cut_lineage(parents.union(votes.groupBy("message_id").agg(F.max_by("parent_id", best).alias("parent_id"))))

    text = F.trim(F.array_join(F.transform(own, lambda x: x["line"]), "\n"))
    linked = (rows.select("message_id", "sent", text.alias("text"))
              .join(parents, "message_id", "left").join(conversation_starts(parents), "message_id", "left")
              .withColumn("conversation_id", F.coalesce("start", "message_id")).drop("start"))
    linked = corpus.in_ranges(linked, ["conversation_id", "sent", "message_id"], "conversations")
    ranges = Window.partitionBy("conversation_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = (linked.groupBy("conversation_id", "range").count()
              .select("conversation_id", "range", F.sum("count").over(ranges).alias("before")).where("before is not null"))
    inside = Window.partitionBy("conversation_id", "range").orderBy("sent", "message_id")
    # One row per range boundary at most, so the rows are safe to broadcast.
    return (linked.withColumn("place", F.row_number().over(inside) - 1)
            .join(F.broadcast(before), ["conversation_id", "range"], "left")
            .select("conversation_id", (F.col("place") + F.coalesce("before", F.lit(0))).alias("position"),
                    "message_id", "parent_id", "text"))
