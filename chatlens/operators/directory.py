"""Captured channel-directory pages -> polls and snapshot listings.

A poll fetches several pages of the live-channel directory.  The roster only
uses a poll when **every** page is one JSON object with a ``streams`` array
whose elements all have a non-empty string ``channel.name``: one bad entry,
an error body or unparseable text voids the whole poll.  Valid polls are
numbered 1, 2, ... in time order; every 19th valid poll is a *sweep* that
evicts channels the directory stopped listing, and starts a new *epoch*.

Pages are parsed once into typed listings; validity is decided per page and
then per poll with one aggregation on ``poll_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens import settings
from chatlens.functions.jsontext import integral_member, kind, member, object_and_fault, parse_wrapped
from chatlens.functions.timekeys import utc_day_number
from chatlens.operators.ordering import number_rows

_LISTINGS = "array<variant>"
_PAGE_FIELDS = "streams ARRAY<STRUCT<channel: STRUCT<name: VARIANT>, viewers: VARIANT, game: VARIANT, delay: VARIANT>>"


def _good_entry(e):
    name = member(e, "$.channel.name")
    return F.coalesce((kind(name) == F.lit("STRING"))
                      & (F.try_variant_get(name, "$", "string") != F.lit("")), F.lit(False))


def page_faults(pages: DataFrame) -> DataFrame:
    """Pages with ``listings`` (typed entries), ``entries`` and ``fault``.

    ``fault`` is null for a good page, else ``'unparseable'``, ``'no_streams'``
    or ``'bad_entry'``.  ``listings`` holds, per element of ``streams``, its
    index, channel name, viewers, game and delay, so later steps never
    touch the JSON text again.  Viewers and delay are INT when the element
    holds a JSON integer, else null; game is text, null when JSON null or
    missing.
    """
    # One parse per page, inside a one-row inline so later expressions read
    # the parsed value instead of parsing the body again.
    wrapped = F.inline(F.array(F.struct(parse_wrapped(F.col("body"), _PAGE_FIELDS).alias("__wrapped"))))
    _, _, parse_fault = object_and_fault(F.col("__wrapped"), F.col("body"))
    with_doc = (pages.select("*", wrapped)
                .select(*pages.columns, F.col("__wrapped").alias("__doc"), parse_fault.alias("__pf")))
    # Listings are read from the parsed wrapper "[body, 0]"; a body that is
    # not one object has no "$[0].streams".
    raw = F.when(F.col("__pf").isNull(), F.try_variant_get(F.col("__doc"), "$[0].streams", _LISTINGS))
    typed = F.transform(raw, lambda e, i: F.struct(
        i.alias("idx"),
        F.try_variant_get(e, "$.channel.name", "string").alias("channel"),
        integral_member(e, "$.viewers").alias("viewers"),
        F.try_variant_get(e, "$.game", "string").alias("game"),
        integral_member(e, "$.delay").alias("delay"),
        _good_entry(e).alias("good")))
    return (with_doc.withColumn("listings", typed)
            .withColumn("entries", F.coalesce(F.size("listings"), F.lit(0)))
            .withColumn("fault",
                        F.when(F.col("__pf").isNotNull(), F.lit("unparseable"))
                        .when(F.col("listings").isNull(), F.lit("no_streams"))
                        .when(F.exists("listings", lambda e: ~e["good"]), F.lit("bad_entry")))
            .select("poll_id", "poll_ts", "page_offset", "entries", "fault", "listings"))


def directory_polls(faults: DataFrame, sweep_every: int = settings.SWEEP_EVERY, first_no: int = 1) -> DataFrame:
    """One row per poll: ``poll_id, poll_ts, pages, entries, valid, poll_no, epoch, sweep``.

    Takes the output of :func:`page_faults`.  Valid polls are numbered from
    ``first_no`` in ``(poll_ts, poll_id)`` order, ranked per UTC day and offset
    by the valid polls of earlier days.
    """
    polls = (faults.groupBy("poll_id")
             .agg(F.min("poll_ts").alias("poll_ts"),
                  F.count(F.lit(1)).cast("int").alias("pages"),
                  F.sum("entries").cast("int").alias("entries"),
                  F.max(F.col("fault") == "unparseable").alias("_unparseable"),
                  F.max(F.col("fault") == "no_streams").alias("_no_streams"),
                  F.max(F.col("fault") == "bad_entry").alias("_bad_entry"),
                  F.count("fault").cast("int").alias("bad_pages")))
    reason = (F.when(F.col("_unparseable"), F.lit("unparseable"))
              .when(F.col("_no_streams"), F.lit("no_streams"))
              .when(F.col("_bad_entry"), F.lit("bad_entry")))
    polls = polls.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
    valid = number_rows(polls.where("valid"), utc_day_number("poll_ts"),
                        ["poll_ts", "poll_id"], "poll_no").select("poll_id", (F.col("poll_no") + (first_no - 1)).alias("poll_no"))
    return (polls.join(valid, "poll_id", "left")
            .select("poll_id", "poll_ts", "pages", "entries", "valid", "poll_no",
                    F.floor(F.col("poll_no") / sweep_every).cast("int").alias("epoch"),
                    F.when(F.col("poll_no").isNotNull(), F.pmod("poll_no", F.lit(sweep_every)) == 0)
                    .alias("sweep"),
                    "reason", "bad_pages"))


def public_polls(polls: DataFrame) -> DataFrame:
    return polls.select("poll_id", "poll_ts", "pages", "entries", "valid", "poll_no", "epoch", "sweep")


def rejected_polls(polls: DataFrame) -> DataFrame:
    """Polls the roster ignores, with the first fault found and the faulty pages."""
    return polls.where(~F.col("valid")).select("poll_id", "poll_ts", "reason", "bad_pages")


def directory_snapshots(faults: DataFrame, polls: DataFrame) -> DataFrame:
    """One typed row per listing of a valid poll, duplicates and order kept.

    ``position = page_offset + index in the page``.
    """
    valid = polls.where("valid").select("poll_id", "poll_ts", "poll_no", "epoch", "sweep")
    listings = faults.select("poll_id", "page_offset", F.explode("listings").alias("e"))
    return (listings.join(valid, "poll_id")
            .select("poll_id", "poll_ts", "poll_no",
                    (F.col("page_offset") + F.col("e.idx")).cast("int").alias("position"),
                    "e.channel", "e.viewers", "e.game", "e.delay", "epoch", "sweep"))


def public_snapshots(snapshots: DataFrame) -> DataFrame:
    return snapshots.select("poll_id", "poll_ts", "poll_no", "position", "channel", "viewers",
                            "game", "delay")


def distinct_channels(snapshots: DataFrame) -> DataFrame:
    """One row per ``(poll_id, channel)``: the first listing, and the listing count."""
    first = F.min_by(F.struct("position", "viewers", "game", "delay"), "position")
    return (snapshots.groupBy("poll_id", "channel")
            .agg(first.alias("f"), F.count(F.lit(1)).cast("int").alias("listings"))
            .select("poll_id", "channel", "f.position", "f.viewers", "f.game", "f.delay", "listings"))


def duplicate_listings(snapshots: DataFrame) -> DataFrame:
    """Channels listed more than once in one valid poll."""
    return (snapshots.groupBy("poll_id", "channel")
            .agg(F.count(F.lit(1)).cast("int").alias("listings"),
                 F.min("position").alias("first_position"),
                 F.max("position").alias("last_position"),
                 F.min_by("viewers", "position").alias("first_viewers"),
                 F.max_by("viewers", "position").alias("last_viewers"))
            .where(F.col("listings") >= 2))


def top_directory(snapshots: DataFrame, n: int = settings.DIRECTORY_SIZE) -> DataFrame:
    """The first ``n`` listings of each valid poll by position.

    Planned as a per-poll WindowGroupLimit; a poll holds at most its pages'
    listings.
    """
    rn = F.row_number().over(Window.partitionBy("poll_id").orderBy("position"))
    return (snapshots.withColumn("__rn", rn).where(F.col("__rn") <= n)
            .select("poll_id", "position", "channel", "viewers", "game", "delay"))
