"""Producer side: enrich captured chat lines with roster values and publish.

A chat line ``(seq, ts, sender, target, message)`` belongs to the channel
named by its target without the first character.  It is enriched with the
viewers, game and delay of the roster version of that channel valid at the
line's arrival; lines of unfollowed channels are dropped (and reported).

The as-of lookup is an interval join bucketed on time (see
:mod:`chatlens.operators.ordering`): a channel carrying a large share of the
chat is spread over one join key per 20 seconds instead of one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens import settings
from chatlens.functions.text import channel_from_target
from chatlens.functions.timekeys import iso_utc_millis
from chatlens.operators.ordering import interval_join

VERSION_COLUMNS = ["channel", "valid_from", "valid_to", "viewers", "game", "delay", "poll_id"]


def match_lines(lines: DataFrame, versions: DataFrame, polls: DataFrame,
                bucket_s: int = settings.ENRICH_BUCKET_S) -> DataFrame:
    """Every chat line with its matching roster version (null when none).

    Adds ``channel``, the version columns, ``matched`` and ``reason``
    (``'no_roster'`` before the first valid poll, ``'untracked'`` for other
    unmatched lines, null when matched).
    """
    with_channel = lines.withColumn("channel", channel_from_target("target"))
    vers = versions.select(*VERSION_COLUMNS).withColumnRenamed("poll_id", "version_poll_id")
    joined = interval_join(with_channel, "ts", vers, "valid_from", "valid_to", ["channel"], bucket_s)
    first_poll = polls.where("valid").select(F.min("poll_ts")).scalar()
    matched = F.col("valid_from").isNotNull()
    reason = (F.when(matched, F.lit(None))
              .when(first_poll.isNull() | (F.col("ts") < first_poll), F.lit("no_roster"))
              .otherwise(F.lit("untracked")).cast("string"))
    return joined.withColumn("matched", matched).withColumn("reason", reason)


def enriched_lines(matched: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return (matched.where("matched")
            .select("seq", "ts", "channel", "sender", "message", "viewers", "game", "delay", *keep))


def dropped_lines(matched: DataFrame) -> DataFrame:
    return matched.where(~F.col("matched")).select("seq", "ts", "target", "channel", "reason")


def untracked_volume(dropped: DataFrame) -> DataFrame:
    """Chat volume of unfollowed channels: lines, first and last arrival."""
    return (dropped.where(F.col("reason") == "untracked").groupBy("channel")
            .agg(F.count(F.lit(1)).alias("lines"), F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts")))


def poll_intervals(polls: DataFrame) -> DataFrame:
    """``[poll_ts, next valid poll_ts)`` of every valid poll (open after the last)."""
    valid = polls.where("valid").select("poll_id", "poll_no", "poll_ts")
    nxt = valid.select((F.col("poll_no") - 1).alias("poll_no"), F.col("poll_ts").alias("next_ts"))
    return valid.join(nxt, "poll_no", "left").select("poll_id", "poll_no", "poll_ts", "next_ts")


def enrichment_coverage(matched: DataFrame, polls: DataFrame,
                        bucket_s: int = settings.ENRICH_BUCKET_S) -> DataFrame:
    """Per valid poll interval: lines enriched and dropped."""
    intervals = poll_intervals(polls)
    tagged = interval_join(matched.select("ts", "matched"), "ts",
                           intervals.withColumnRenamed("poll_no", "interval_no"),
                           "poll_ts", "next_ts", [], bucket_s, how="inner")
    counts = (tagged.groupBy("poll_id")
              .agg(F.count(F.when(F.col("matched"), 1)).alias("enriched"),
                   F.count(F.when(~F.col("matched"), 1)).alias("dropped")))
    zero = F.lit(0).cast("long")
    return (intervals.join(counts, "poll_id", "left")
            .select("poll_id", "poll_no", F.coalesce("enriched", zero).alias("enriched"),
                    F.coalesce("dropped", zero).alias("dropped")))


def encode_envelopes(enriched: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Enriched lines -> ``seq, value``: the seven-member JSON envelope.

    Null values are written as JSON null, never omitted.  ``keep`` lists
    further columns to carry along.
    """
    record = F.struct(
        iso_utc_millis("ts").alias("Time"),
        F.col("channel").alias("Channel"),
        F.col("sender").alias("User"),
        F.col("message").alias("Message"),
        F.col("viewers").alias("Viewers"),
        F.col("game").alias("Game"),
        F.col("delay").alias("Delay"),
    )
    return enriched.select("seq", F.to_json(record, {"ignoreNullFields": "false"}).alias("value"),
                           *(keep or []))


def lines_as_messages(enriched: DataFrame) -> DataFrame:
    """Enriched lines as the consumer decodes them after publishing.

    A line whose viewers or game is null cannot be decoded strictly, so it
    counts as the sentinel record.
    """
    bad = F.col("viewers").isNull() | F.col("game").isNull()
    return enriched.select(
        "seq", "ts",
        F.when(bad, F.lit(settings.ERROR_CHANNEL)).otherwise(F.col("channel")).alias("channel"),
        F.when(bad, F.lit(settings.ERROR_VIEWERS)).otherwise(F.col("viewers")).cast("int").alias("viewers"),
        F.when(bad, F.lit(settings.ERROR_GAME)).otherwise(F.col("game")).alias("game"),
        F.when(bad, F.lit(settings.ERROR_MESSAGE)).otherwise(F.col("message")).alias("message"),
    )
