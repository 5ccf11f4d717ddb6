"""Sliding-window channel status.

A window is the half-open interval ``[window_end - size, window_end)`` where
``window_end`` is a whole multiple of ``slide`` counted from the epoch.  Each
message therefore falls in ``size / slide`` windows (three with the default
30 s / 10 s).  For every channel and window holding at least one message the
status row carries:

* ``count``         - messages in the window, repeated deliveries included;
* ``messageLength`` - total words of those messages (despite the name);
* ``viewers``, ``game`` - taken together from the message with the greatest
  ``(ts, seq)``, i.e. the last one to arrive;
* ``date``, ``time`` - the UTC date key of ``window_end`` and the
  milliseconds from that date's midnight to ``window_end``.

Plan: messages are first folded into *panes* of ``gcd(size, slide)``
seconds keyed by ``(channel, pane)``.  Every message in a pane belongs to the
same windows, so words are counted and the message row is aggregated once,
not once per window; partial aggregation before the shuffle collapses a busy
channel's pane on each map task, and hashing ``(channel, pane)`` spreads a
hot channel over many reducers.  The much smaller pane rows are then
fanned out to their ``size / gcd`` windows and summed per
``(channel, window_end)``.  Panes can also be stored and summed later, together
with those of other batches.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens import settings
from chatlens.functions.arith import MICROS, floor_div
from chatlens.functions.text import word_count
from chatlens.functions.timekeys import date_key, day_offset

_US = MICROS


def check_window(size_s: int, slide_s: int) -> None:
    if size_s <= 0 or slide_s <= 0:
        raise ValueError("window size and slide must be positive")
    if slide_s > size_s:
        raise ValueError(f"window slide ({slide_s} s) must not exceed its size ({size_s} s)")


def window_membership(messages: DataFrame, size_s: int = settings.WINDOW_SIZE_S,
                      slide_s: int = settings.WINDOW_SLIDE_S) -> DataFrame:
    """One row per message and window containing it: ``seq, channel, window_start, window_end``."""
    check_window(size_s, slide_s)
    ts_us = F.unix_micros("ts")
    slide_us = slide_s * _US
    # window_end e is a multiple of slide with ts < e <= ts + size.
    first = floor_div(ts_us, slide_us) + 1
    last = floor_div(ts_us + F.lit(size_s * _US), slide_us)
    ends = F.explode(F.sequence(first, last)).alias("end_idx")
    return (messages.select("seq", "channel", ends)
            .select("seq", "channel",
                    F.timestamp_micros(F.col("end_idx") * slide_us - size_s * _US).alias("window_start"),
                    F.timestamp_micros(F.col("end_idx") * slide_us).alias("window_end")))


def message_panes(messages: DataFrame, size_s: int = settings.WINDOW_SIZE_S,
                  slide_s: int = settings.WINDOW_SLIDE_S) -> DataFrame:
    """Messages folded into panes: ``channel, pane, count, messageLength, last``.

    ``pane`` numbers the panes of ``gcd(size, slide)`` seconds since the epoch.
    ``last`` holds ``ts, seq, viewers, game`` of the pane's last message.  Panes
    of several sets of messages add up to the status of all of them, see
    :func:`status_of_panes`.
    """
    check_window(size_s, slide_s)
    return (messages
            .select("channel", F.struct("ts", "seq", "viewers", "game").alias("last"),
                    word_count("message").cast("long").alias("words"),
                    floor_div(F.unix_micros("ts"), gcd(size_s, slide_s) * _US).alias("pane"))
            .groupBy("channel", "pane")
            .agg(F.count(F.lit(1)).alias("count"), F.sum("words").alias("messageLength"), F.max("last").alias("last")))


def pane_windows(panes: DataFrame, size_s: int = settings.WINDOW_SIZE_S,
                 slide_s: int = settings.WINDOW_SLIDE_S) -> DataFrame:
    """Each pane with every window that holds it, as ``window_no``: its end in slides."""
    # Pane [p, p + g) lies in the windows whose end e is a multiple of slide with p < e <= p + size.
    start_us = F.col("pane") * (gcd(size_s, slide_s) * _US)
    first = floor_div(start_us, slide_s * _US) + 1
    last = floor_div(start_us + F.lit(size_s * _US), slide_s * _US)
    return panes.withColumn("window_no", F.explode(F.sequence(first, last)))


def window_status(placed: DataFrame, slide_s: int = settings.WINDOW_SLIDE_S, clock: str = "24h",
                  extra: Sequence[Column] = ()) -> DataFrame:
    """Status rows of panes placed by :func:`pane_windows`, with ``extra`` aggregates."""
    windows = (placed.groupBy("channel", "window_no")
               .agg(F.sum("count").alias("count"), F.sum("messageLength").alias("messageLength"), F.max("last").alias("last"), *extra)
               .withColumn("window_end", F.timestamp_micros(F.col("window_no") * (slide_s * _US))))
    known = {"channel", "window_no", "count", "messageLength", "last", "window_end"}
    return windows.select(
        "channel",
        date_key("window_end").alias("date"),
        day_offset("window_end", clock).alias("time"),
        F.col("count").cast("long").alias("count"),
        F.col("last.viewers").cast("int").alias("viewers"),
        F.col("last.game").alias("game"),
        F.col("messageLength").cast("long").alias("messageLength"),
        "window_end",
        *[c for c in windows.columns if c not in known],
    )


def channel_status(messages: DataFrame, size_s: int = settings.WINDOW_SIZE_S,
                   slide_s: int = settings.WINDOW_SLIDE_S, clock: str = "24h") -> DataFrame:
    """Decoded messages -> status rows, one per channel and non-empty window.

    Input columns: ``seq, ts, channel, viewers, game, message``.  Output:
    ``channel, date, time, count, viewers, game, messageLength, window_end``.
    """
    return window_status(pane_windows(message_panes(messages, size_s, slide_s), size_s, slide_s), slide_s, clock)


def legacy_store_view(legacy_status: DataFrame) -> DataFrame:
    """What a store keyed ``(channel, date, time)`` keeps of 12-hour-clock rows.

    Later writes overwrite earlier ones, so per key the row with the greatest
    ``window_end`` remains.
    """
    cols = [c for c in legacy_status.columns if c not in ("channel", "date", "time")]
    return (legacy_status.groupBy("channel", "date", "time")
            .agg(F.max_by(F.struct(*cols), "window_end").alias("r"))
            .select("channel", "date", "time", *[F.col(f"r.{c}").alias(c) for c in cols]))
