"""Named queries over stored status history (the ``status_archive`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens import settings
from chatlens.operators import boards as B
from chatlens.operators import history as H
from chatlens.operators import scores as S
from chatlens.sources import store, tables


def resolved(spark: SparkSession, folder: str) -> DataFrame:
    return H.resolve_history(tables.status_archive(spark, folder))


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stored history with keys written by retried batches resolved."""
    return resolved(spark, folder)


def busiest_channel_day(history: DataFrame) -> DataFrame:
    """The channel and day with the most windows (ties: greatest channel, date).

    Used as the default lookup when no channel and day are given.
    """
    return (history.groupBy("channel", "date").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("channel").desc(), F.col("date").desc())
            .limit(1).select("channel", "date"))


def channel_history(spark: SparkSession, folder: str, channel: str | None = None,
                    date: str | None = None) -> DataFrame:
    """One channel's rows for one day, by time.

    Without ``channel`` and ``date`` the busiest channel-day is shown; one
    without the other is an error.
    """
    if (channel is None) != (date is None):
        raise ValueError("channel and date must be given together")
    if channel is not None:
        return H.channel_history(tables.status_archive(spark, folder), channel, date)
    hist = resolved(spark, folder)
    pick = busiest_channel_day(hist)
    return (hist.join(F.broadcast(pick), ["channel", "date"], "left_semi")
            .select("date", "count", "time", "viewers", "messageLength").orderBy("time"))


def channel_views_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each channel-day as the nested JSON document the dashboard graph reads."""
    return H.channel_views_json(resolved(spark, folder))


def broadcast_sessions(spark: SparkSession, folder: str, gap_s: int = 600) -> DataFrame:
    """When each channel was live in chat, how much was written and when most."""
    return H.broadcast_sessions(resolved(spark, folder), gap_s)


def game_day_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and game: its channels and audience, and how engaged and wordy its chat was."""
    return H.game_day_report(resolved(spark, folder))


def metric_series(spark: SparkSession, folder: str) -> DataFrame:
    """The four graph series of every channel-day, unfloored."""
    return H.metric_series(resolved(spark, folder))


def series_range(spark: SparkSession, folder: str, span: str = "10m") -> DataFrame:
    """The last ten minutes (by default) of every series."""
    return H.series_range(resolved(spark, folder), span)


def answer_history_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Each logged dashboard request's series points.

    Requests that cannot be answered are written to a side output with the
    reason.
    """
    requests = tables.history_requests(spark, folder)
    side = f"{store.run_folder(spark, 'requests')}/unanswered"
    store.write_side_output(H.unanswered_requests(requests, resolved(spark, folder)), side)
    # Repeats are resolved per (channel, date, time), so the archive can be
    # cut to the requested channel-days first: only those are deduplicated.
    asked = tables.status_archive(spark, folder).join(H.requested_days(requests), ["channel", "date"],
                                                      "left_semi")
    return H.answer_history_requests(requests, H.resolve_history(asked))


def unanswered_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Logged dashboard requests that cannot be answered, with the reason."""
    return H.unanswered_requests(tables.history_requests(spark, folder), resolved(spark, folder))


def channel_day_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Windows, first and last end, peaks and last game of every channel-day."""
    return H.channel_day_summary(resolved(spark, folder))


def history_scores(spark: SparkSession, folder: str) -> DataFrame:
    hist = resolved(spark, folder).drop("batch_id")
    return S.latest_scores(hist)


def rebuild_boards_from_history(spark: SparkSession, folder: str) -> DataFrame:
    """The four boards restored from stored history after the scores were lost."""
    return B.leaderboards(history_scores(spark, folder))


def leader_series(spark: SparkSession, folder: str, board: str = "active",
                  metric: str = "activity") -> DataFrame:
    """Series of the channel leading ``board`` over its latest day of history."""
    spec = [b for b in settings.BOARDS if b[0] == board]
    if not spec:
        raise ValueError(f"unknown board {board!r}")
    if metric not in H.METRICS:
        raise ValueError(f"unknown metric {metric!r}")
    hist = resolved(spark, folder).drop("batch_id")
    latest_rows = S.latest_status(hist)
    leader = (B.board_rows(S.window_scores(latest_rows), spec, k=1)
              .select(F.col("name").alias("channel")))
    # One row: the leader and the date of its latest window.
    leader_day = (leader.join(latest_rows.select("channel", "date"), "channel"))
    day_rows = hist.join(F.broadcast(leader_day), ["channel", "date"], "left_semi")
    return (H.metric_series(day_rows, metrics=(metric,))
            .select("channel", "date", "ts", "value"))
