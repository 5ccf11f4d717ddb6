"""Board scores of status rows, and the latest-scores table behind the boards.

Scores never expire: a channel that falls silent keeps the scores of its last
non-empty window.  The table is therefore "latest row per channel", not "rows
of the latest window".  A board reset empties the table; later windows refill
it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens import settings
from chatlens.functions.scores import score_columns

STATUS_COLUMNS = ["channel", "date", "time", "count", "viewers", "game", "messageLength", "window_end"]


def window_scores(status: DataFrame, size_s: int = settings.WINDOW_SIZE_S) -> DataFrame:
    """The four scores of every status row: ``channel, window_end`` + scores."""
    return status.select("channel", "window_end", *score_columns(size_s))


def _bound(value: datetime | Column | None) -> Column | None:
    if value is None or isinstance(value, Column):
        return value
    return F.lit(value).cast("timestamp")


def latest_status(status: DataFrame, as_of: datetime | Column | None = None,
                  after: datetime | Column | None = None) -> DataFrame:
    """Per channel, the status row with the greatest ``window_end``.

    Only rows with ``after < window_end <= as_of`` count (either bound may be
    omitted).  The shuffle is on ``channel`` after partial aggregation, so
    each map task sends at most one row per channel.
    """
    rows = status
    as_of_c, after_c = _bound(as_of), _bound(after)
    if as_of_c is not None:
        rows = rows.where(F.col("window_end") <= as_of_c)
    if after_c is not None:
        rows = rows.where(after_c.isNull() | (F.col("window_end") > after_c))
    others = [c for c in STATUS_COLUMNS if c != "channel"]
    return (rows.groupBy("channel")
            .agg(F.max_by(F.struct(*others), "window_end").alias("r"))
            .select("channel", *[F.col(f"r.{c}").alias(c) for c in others]))


def latest_scores(status: DataFrame, size_s: int = settings.WINDOW_SIZE_S,
                  as_of: datetime | Column | None = None,
                  after: datetime | Column | None = None) -> DataFrame:
    """Each channel's four scores from its most recent window."""
    return window_scores(latest_status(status, as_of, after), size_s)


def newest_scores(scores: DataFrame) -> DataFrame:
    """Per channel the scores row with the greatest ``window_end``.

    Folds a batch's scores into the stored table: scores never expire, so
    channels absent from the batch keep their row.
    """
    others = [c for c in scores.columns if c != "channel"]
    return (scores.groupBy("channel")
            .agg(F.max_by(F.struct(*others), "window_end").alias("r"))
            .select("channel", *[F.col(f"r.{c}").alias(c) for c in others]))


def last_reset_before(resets: DataFrame, as_of: Column) -> Column:
    """Scalar: the greatest ``reset_ts <= as_of``, null when there is none."""
    return resets.where(F.col("reset_ts") <= as_of).select(F.max("reset_ts")).scalar()


def scores_after_reset(status: DataFrame, resets: DataFrame,
                       size_s: int = settings.WINDOW_SIZE_S,
                       as_of: datetime | Column | None = None) -> DataFrame:
    """Latest scores as the boards hold them after the last reset before ``as_of``.

    ``as_of`` defaults to the greatest ``window_end`` of ``status``.  Both
    bounds are scalar subqueries, evaluated once by the engine, not
    collected by the caller.
    """
    as_of_c = _bound(as_of)
    if as_of_c is None:
        as_of_c = status.select(F.max("window_end")).scalar()
    return latest_scores(status, size_s, as_of=as_of_c, after=last_reset_before(resets, as_of_c))
