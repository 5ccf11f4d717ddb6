"""Boards between resets.

Resets cut time into periods numbered from 1.  A period runs from the reset
before it (exclusive) to its own reset (inclusive); the one after the last
reset is still running.  Its boards rank the latest window that each channel
has inside the period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens import settings
from chatlens.functions.timekeys import utc_day_number
from chatlens.operators.boards import board_rows
from chatlens.operators.ordering import number_rows


def with_period(rows: DataFrame, resets: DataFrame) -> DataFrame:
    """Adds ``period``, the number of the period that holds ``window_end``.

    Only the distinct window ends meet the resets, day by day; resets of
    earlier days enter as one count per day.
    """
    ends = rows.select("window_end").distinct().withColumn("day", utc_day_number("window_end"))
    marks = resets.select("reset_ts", utc_day_number("reset_ts").alias("day"))
    days = (ends.select("day", F.lit(0).alias("resets")).distinct()
            .unionByName(marks.groupBy("day").agg(F.count(F.lit(1)).alias("resets")))
            .groupBy("day").agg(F.sum("resets").alias("resets"))
            .select("day", (F.sum("resets").over(Window.orderBy("day")) - F.col("resets")).alias("earlier")))
    same_day = (ends.join(marks, "day", "left").groupBy("window_end", "day")
                .agg(F.count(F.when(F.col("reset_ts") < F.col("window_end"), 1)).alias("passed")))
    periods = same_day.join(days, "day").select("window_end", (F.col("earlier") + F.col("passed") + 1).cast("int").alias("period"))
    return rows.join(periods, "window_end")


def latest_in_period(scores: DataFrame, order: list[str]) -> DataFrame:
    """Per period and channel the row of ``scores`` that is greatest in ``order``."""
    others = [c for c in scores.columns if c not in ("period", "channel")]
    return (scores.groupBy("period", "channel").agg(F.max_by(F.struct(*others), F.struct(*order)).alias("r"))
            .select("period", "channel", "r.*"))


def period_boards(latest: DataFrame, resets: DataFrame, k: int = settings.BOARD_SIZE) -> DataFrame:
    """The boards of every period: ``period, board, rank, name, value, reset_id``.

    ``latest`` holds one row of scores per period and channel.  ``reset_id``
    is the reset that ended the period, null for the one still running.
    """
    ended = number_rows(resets, utc_day_number("reset_ts"), ["reset_ts", "reset_id"], "period").select("period", "reset_id")
    return (board_rows(latest, k=k, within=["period"]).join(ended, "period", "left")
            .select("period", "board", "rank", "name", "value", "reset_id"))
