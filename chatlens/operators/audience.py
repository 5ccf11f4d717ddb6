"""Chatters that channels share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.sources.store import cut_lineage


def audience_overlap(lines: DataFrame, block: int = 32) -> DataFrame:
    """Every pair of channels with common chatters: ``channel_a, channel_b, shared, chatters_a, chatters_b, overlap``.

    ``lines`` holds ``channel`` and ``sender``; null senders don't count.
    Chatters who write in the same set of channels are counted together, so
    the pairs of a set are made once, however many have it.  A large set makes
    its pairs in several tasks, ``block`` first channels in each.
    """
    sets = (lines.where("sender IS NOT NULL").select("channel", "sender").distinct()
            .groupBy("sender").agg(F.array_sort(F.collect_set("channel")).alias("channels"))
            .groupBy("channels").agg(F.count(F.lit(1)).alias("chatters")))
    sets = cut_lineage(sets)
    totals = sets.select(F.explode("channels").alias("channel"), "chatters").groupBy("channel").agg(F.sum("chatters").alias("chatters"))
    blocks = (sets.where(F.size("channels") > 1)
              .select("channels", "chatters", F.explode(F.sequence(F.lit(1), F.size("channels"), F.lit(block))).alias("first"))
              .repartition(F.xxhash64("channels", "first")))
    pairs = (blocks.select("channels", "chatters", F.explode(F.slice("channels", F.col("first"), F.lit(block))).alias("channel_a"))
             .select("channel_a", "chatters", F.explode(F.filter("channels", lambda c: c > F.col("channel_a"))).alias("channel_b"))
             .groupBy("channel_a", "channel_b").agg(F.sum("chatters").alias("shared")))
    shared, a, b = F.col("shared"), F.col("chatters_a"), F.col("chatters_b")
    return (pairs.join(totals.select(F.col("channel").alias("channel_a"), F.col("chatters").alias("chatters_a")), "channel_a")
            .join(totals.select(F.col("channel").alias("channel_b"), F.col("chatters").alias("chatters_b")), "channel_b")
            .select("channel_a", "channel_b", "shared", "chatters_a", "chatters_b", (shared / (a + b - shared)).alias("overlap")))
