"""Replay of the boards: how they stood after every window close.

For every distinct ``window_end`` ``e`` of the status rows, each board is
ranked over the latest row per channel with ``r(e) < window_end <= e``,
where ``r(e)`` is the last board reset at or before ``e``.

A status row of a channel therefore counts for the instants
``[window_end, end)``, where ``end`` is the channel's next window end or the
first reset at or after ``window_end``, whichever comes first.  Expanding
every row over every instant would repeat each silent channel at every
instant.  Instead, time is cut into blocks (an hour by default):

* channels with a row starting inside a block are *active* there; all their
  rows touching the block stay candidates;
* the other channels hold one fixed score through the block (a reset can
  only remove all of them at once), so their relative order never changes
  and only the best ``skip + k`` of them per board can ever be shown.

Only these candidates are fanned out over the instants of the block, and
ranked per instant and board with a WindowGroupLimit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens import settings
from chatlens.operators.ordering import interval_join, next_in_time, number_rows
from chatlens.operators.scores import window_scores
from chatlens.functions.arith import MICROS, floor_div, int_range
from chatlens.functions.timekeys import utc_day_number

_US = MICROS


def with_next_reset(rows: DataFrame, resets: DataFrame, ts_col: str,
                    bucket_s: int = 3600) -> DataFrame:
    """Adds ``next_reset``: the first reset at or after ``ts_col`` (null if none).

    Resets cut time into gaps ``[previous reset, reset)``; a row finds the gap
    holding the instant just before it with the bucketed interval join.
    """
    numbered = number_rows(resets.select("reset_ts"), utc_day_number("reset_ts"), ["reset_ts"], "i")
    nxt = numbered.select((F.col("i") - 1).alias("i"), F.col("reset_ts").alias("gap_end"))
    earliest = rows.select(F.min(ts_col)).scalar()
    first_gap = (resets.sparkSession.range(1)
                 .select(F.lit(0).alias("i"), (earliest - F.expr("INTERVAL 1 SECOND")).alias("gap_start")))
    gaps = (numbered.select("i", F.col("reset_ts").alias("gap_start")).unionByName(first_gap)
            .join(nxt, "i", "left").select("gap_start", "gap_end"))
    probe = rows.withColumn("__probe", F.col(ts_col) - F.expr("INTERVAL 1 MICROSECOND"))
    joined = interval_join(probe, "__probe", gaps, "gap_start", "gap_end", [], bucket_s)
    return joined.withColumnRenamed("gap_end", "next_reset").drop("__probe", "gap_start")


def board_timeline(status: DataFrame, resets: DataFrame,
                   boards=settings.BOARDS, k: int = settings.BOARD_SIZE,
                   size_s: int = settings.WINDOW_SIZE_S, slide_s: int = settings.WINDOW_SLIDE_S,
                   block_s: int = 3600) -> DataFrame:
    """``as_of, board, rank, name, value`` for every window close ``as_of``."""
    if block_s % slide_s:
        raise ValueError("block length must be a multiple of the slide")
    block_us, slide_us = block_s * _US, slide_s * _US
    scores = window_scores(status, size_s).withColumnRenamed("window_end", "t")
    rows = with_next_reset(next_in_time(scores, ["channel"], "t", "t_next"), resets, "t")
    rows = rows.withColumn("end", F.least("t_next", "next_reset"))

    instants = status.select(F.col("window_end").alias("as_of")).distinct()
    last_us = F.unix_micros(instants.select(F.max("as_of")).scalar())
    entries = F.array(*[
        F.struct(F.lit(name).alias("board"), F.col(score).alias("value"), F.lit(skip).alias("skip"))
        for name, score, skip in boards])
    t_us = F.unix_micros("t")
    # Exclusive end in micros; an open row lasts past the last instant.
    end_us = F.coalesce(F.unix_micros("end"), last_us + 1)
    per_board = rows.select("channel", "t", t_us.alias("t_us"), end_us.alias("end_us"),
                            F.explode(entries).alias("b")) \
        .select("channel", "t", "t_us", "end_us", "b.board", "b.value", "b.skip")
    first_blk = floor_div(F.col("t_us"), block_us)
    last_blk = floor_div(F.col("end_us") - 1, block_us)
    in_blocks = per_board.withColumn(
        "blk", F.explode(int_range(first_blk, last_blk, 1)))
    blk_start = F.col("blk") * block_us
    active = F.max((F.col("t_us") >= blk_start).cast("int")).over(
        Window.partitionBy("blk", "board", "channel"))
    tagged = in_blocks.withColumn("active", active == 1)
    static_rank = F.row_number().over(
        Window.partitionBy("blk", "board", "active").orderBy(F.col("value").desc(),
                                                             F.col("channel").desc()))
    bound = max(int(skip) for _, _, skip in boards) + k
    candidates = tagged.withColumn("srank", static_rank).where(
        F.col("active") | ((F.col("srank") <= F.lit(bound)) & (F.col("srank") <= F.col("skip") + F.lit(k))))
    lo = F.greatest(F.col("t_us"), blk_start)
    hi = F.least(F.col("end_us"), blk_start + block_us)
    first_e = (floor_div(lo - 1, slide_us) + 1) * slide_us
    last_e = floor_div(hi - 1, slide_us) * slide_us
    at = (candidates
          .select("channel", "board", "value", "skip",
                  F.explode(int_range(first_e, last_e, slide_us)).alias("e_us"))
          .withColumn("as_of", F.timestamp_micros("e_us"))
          .join(instants, "as_of", "left_semi"))
    rn = F.row_number().over(Window.partitionBy("as_of", "board")
                             .orderBy(F.col("value").desc(), F.col("channel").desc()))
    ranked = at.withColumn("rn", rn).where(F.col("rn") <= F.lit(bound))
    return (ranked.where((F.col("rn") > F.col("skip")) & (F.col("rn") <= F.col("skip") + F.lit(k)))
            .select("as_of", "board", (F.col("rn") - F.col("skip")).cast("int").alias("rank"),
                    F.col("channel").alias("name"), "value"))


def board_changes(timeline: DataFrame, closes: DataFrame) -> DataFrame:
    """The places of ``timeline`` that differ from the window close before.

    ``closes`` holds every close as ``as_of``, also those at which all boards
    are empty.  A place that became empty has a null ``name`` and ``value``.
    """
    numbered = number_rows(closes.select("as_of").distinct(), utc_day_number("as_of"), ["as_of"], "i")
    places = timeline.join(numbered, "as_of").select("i", "board", "rank", "name", "value")
    before = places.select((F.col("i") + 1).alias("i"), "board", "rank", F.col("name").alias("old_name"), F.col("value").alias("old_value"))
    same = F.col("name").eqNullSafe(F.col("old_name")) & F.col("value").eqNullSafe(F.col("old_value"))
    return (places.join(before, ["i", "board", "rank"], "full").where(~same).join(numbered, "i")
            .select("as_of", "board", "rank", "name", "value"))
