"""The roster: which channels are followed, with their audience values, over time.

Rules, over valid polls numbered ``k = 1, 2, ...`` with ``epoch = k div 19``:

* after poll ``k`` the roster holds every channel listed by some valid poll
  ``j <= k`` of ``k``'s epoch, with the values of its latest such listing
  (within a poll, the listing with the greatest position wins);
* so a channel the directory stops listing stays, with stale values, until
  the next sweep poll (``k`` a multiple of 19), which starts a new epoch.

That closed form turns the step-by-step upsert into window functions over
a channel's listings within one epoch, ordered by poll number: each group
holds at most one listing per poll of one epoch (19), never more, however
long the history or busy the channel.  Derived tables (additions, removals, the
roster after each poll) fan each listing out over at most one epoch of polls.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens import settings
from chatlens.functions.arith import int_range


def channel_listings(snapshots: DataFrame, sweep_every: int = settings.SWEEP_EVERY) -> DataFrame:
    """One row per channel and valid poll listing it, with the values that stay.

    Adds the channel's previous and next listing poll within the same epoch
    (``prev_no``, ``next_no``, ``next_ts``) and the end of the epoch.  A
    version never outlives its epoch, so the windows are partitioned by
    ``(channel, epoch)``: each group holds at most one epoch of polls, however
    long the history and however busy the channel.
    """
    last = F.max_by(F.struct("viewers", "game", "delay"), "position")
    per_poll = (snapshots.groupBy("channel", "poll_id", "poll_ts", "poll_no", "epoch")
                .agg(last.alias("v"))
                .select("channel", "poll_id", "poll_ts", "poll_no", "epoch", "v.viewers", "v.game",
                        "v.delay"))
    w = Window.partitionBy("channel", "epoch").orderBy("poll_no")
    return (per_poll
            .withColumn("prev_no", F.lag("poll_no").over(w))
            .withColumn("next_no", F.lead("poll_no").over(w))
            .withColumn("next_ts", F.lead("poll_ts").over(w))
            .withColumn("epoch_end_no", ((F.col("epoch") + 1) * sweep_every).cast("int")))


def roster_versions(listings: DataFrame, polls: DataFrame) -> DataFrame:
    """Versioned roster: ``channel, valid_from, valid_to, viewers, game, delay, poll_id``.

    A version starts at each valid poll listing the channel and ends at the
    next poll that lists it again or starts a new epoch, whichever comes
    first; ``valid_to`` is null while it is still in the roster.
    """
    starts = polls.where("valid AND sweep").select(F.col("poll_no").alias("epoch_end_no"),
                                         F.col("poll_ts").alias("epoch_end_ts"))
    return (listings.join(starts, "epoch_end_no", "left")
            .select("channel", F.col("poll_ts").alias("valid_from"),
                    F.least("next_ts", "epoch_end_ts").alias("valid_to"),
                    "viewers", "game", "delay", "poll_id"))


def roster_as_of(versions: DataFrame, at: datetime | Column | None = None) -> DataFrame:
    """Channels followed at ``at`` (default: the latest version start)."""
    if at is None:
        at_c = versions.select(F.max("valid_from")).scalar()
    elif isinstance(at, Column):
        at_c = at
    else:
        at_c = F.lit(at).cast("timestamp")
    return (versions.where((F.col("valid_from") <= at_c)
                           & (F.col("valid_to").isNull() | (F.col("valid_to") > at_c)))
            .select("channel", "viewers", "game", "delay", F.col("valid_from").alias("since")))


def _valid_poll_ids(polls: DataFrame) -> DataFrame:
    return polls.where("valid").select("poll_id", "poll_no", "sweep")


def channels_added(distinct: DataFrame, listings: DataFrame, polls: DataFrame,
                   sweep_every: int = settings.SWEEP_EVERY) -> DataFrame:
    """Listed channels not in the roster after the previous valid poll.

    A channel listed by poll ``k`` was in the roster after ``k - 1`` exactly
    when it was listed earlier in ``k - 1``'s epoch.  Inside an epoch that is
    an earlier listing of the same epoch; for the first poll of an epoch (a
    sweep) it is any listing in the epoch before.  Values are those of the
    first listing in ``k``.
    """
    in_epoch = listings.select("channel", "epoch", "poll_id", "poll_no", "prev_no")
    seen_before = (listings.select("channel", (F.col("epoch") + 1).alias("epoch"))
                   .distinct().withColumn("seen", F.lit(True)))
    sweep = F.pmod(F.col("poll_no"), F.lit(sweep_every)) == 0
    new = (in_epoch.join(seen_before, ["channel", "epoch"], "left")
           .where(F.when(sweep, F.col("seen").isNull()).otherwise(F.col("prev_no").isNull()))
           .select("channel", "poll_id", "poll_no"))
    return (new.join(distinct, ["poll_id", "channel"])
            .select("poll_id", "poll_no", "channel", "viewers", "game", "delay"))


def channels_removed(listings: DataFrame, polls: DataFrame,
                     sweep_every: int = settings.SWEEP_EVERY) -> DataFrame:
    """Followed channels a valid poll does not list; ``evicted`` on sweep polls.

    After its listing at poll ``j`` a channel is unlisted by each poll ``k``
    with ``j < k < next listing`` while it is still followed, i.e. up to and
    including the sweep that ends ``j``'s epoch, unless that sweep lists it.
    """
    last_no = polls.select(F.max("poll_no")).scalar()
    # Listings made by sweep polls: the sweep ending the previous epoch.
    at_sweep = (listings.where(F.pmod(F.col("poll_no"), F.lit(sweep_every)) == 0)
                .select("channel", F.col("poll_no").alias("epoch_end_no"),
                        F.lit(True).alias("listed_at_sweep")))
    within = F.coalesce(F.col("next_no") - 1,
                        F.when(F.col("listed_at_sweep"), F.col("epoch_end_no") - 1)
                        .otherwise(F.col("epoch_end_no")))
    upper = F.least(within, last_no)
    fan = (listings.join(at_sweep, ["channel", "epoch_end_no"], "left")
           .select("channel", F.explode(int_range(F.col("poll_no") + 1, upper).cast("array<int>")).alias("poll_no")))
    return (fan.join(_valid_poll_ids(polls), "poll_no")
            .select("poll_id", "poll_no", "channel", F.col("sweep").alias("evicted")))


def roster_after_each_poll(listings: DataFrame, polls: DataFrame) -> DataFrame:
    """The full roster right after every valid poll; ``listed_now`` if the poll lists it."""
    last_no = polls.select(F.max("poll_no")).scalar()
    upper = F.least(F.coalesce(F.col("next_no") - 1, last_no), F.col("epoch_end_no") - 1, last_no)
    fan = listings.select("channel", "viewers", "game", "delay", F.col("poll_no").alias("from_no"),
                          F.explode(int_range(F.col("poll_no"), upper).cast("array<int>")).alias("poll_no"))
    return (fan.join(_valid_poll_ids(polls), "poll_no")
            .select("poll_id", "poll_no", "channel", "viewers", "game", "delay",
                    (F.col("poll_no") == F.col("from_no")).alias("listed_now")))


def roster_changes(listings: DataFrame, polls: DataFrame, sweep_every: int = settings.SWEEP_EVERY) -> DataFrame:
    """What each valid poll does to the roster: ``poll_id, poll_no, poll_ts, channel, change, viewers, game, delay``.

    A listed channel is ``'inserted'`` or, if it was followed before,
    ``'refreshed'``.  A sweep also gives an ``'evicted'`` row, with the last
    values held, for each channel of the epoch before that it does not list.
    """
    values = ["viewers", "game", "delay"]
    before = listings.select("channel", (F.col("epoch") + 1).alias("epoch"), F.lit(True).alias("followed")).distinct()
    sweep = F.pmod(F.col("poll_no"), F.lit(sweep_every)) == 0
    known = F.when(sweep, F.col("followed").isNotNull()).otherwise(F.col("prev_no").isNotNull())
    listed = (listings.join(before, ["channel", "epoch"], "left")
              .select("poll_no", "channel", F.when(known, "refreshed").otherwise("inserted").alias("change"), *values))
    at_sweep = listings.where(sweep).select("channel", F.col("poll_no").alias("epoch_end_no"))
    evicted = (listings.where(F.col("next_no").isNull()).join(at_sweep, ["channel", "epoch_end_no"], "left_anti")
               .select(F.col("epoch_end_no").alias("poll_no"), "channel", F.lit("evicted").alias("change"), *values))
    return (listed.unionByName(evicted).join(polls.where("valid").select("poll_id", "poll_no", "poll_ts"), "poll_no")
            .select("poll_id", "poll_no", "poll_ts", "channel", "change", *values))


def roster_churn(distinct: DataFrame, added: DataFrame, removed: DataFrame,
                 polls: DataFrame) -> DataFrame:
    """Per valid poll: channels listed, added, unlisted, evicted, and roster size.

    The roster after a poll is what it lists plus, except on a sweep, the
    followed channels it no longer lists.
    """
    listed = distinct.groupBy("poll_id").agg(F.count(F.lit(1)).alias("listed"))
    n_added = added.groupBy("poll_id").agg(F.count(F.lit(1)).alias("added"))
    n_unlisted = removed.groupBy("poll_id").agg(F.count(F.lit(1)).alias("unlisted"))
    zero = F.lit(0).cast("long")
    out = (_valid_poll_ids(polls)
           .join(listed, "poll_id", "left").join(n_added, "poll_id", "left")
           .join(n_unlisted, "poll_id", "left")
           .select("poll_id", "poll_no", "sweep",
                   F.coalesce("listed", zero).alias("listed"),
                   F.coalesce("added", zero).alias("added"),
                   F.coalesce("unlisted", zero).alias("unlisted")))
    return out.select("poll_id", "poll_no", "listed", "added", "unlisted",
                      F.when(F.col("sweep"), F.col("unlisted")).otherwise(zero).alias("evicted"),
                      (F.col("listed") + F.when(F.col("sweep"), zero).otherwise(F.col("unlisted")))
                      .alias("roster_size"))
