"""The four channel leaderboards and their JSON documents.

A board orders the latest-scores table by one score, descending, then by
channel name descending in binary (UTF-8 byte) order, so of equal scores
``'b'`` comes before ``'a'``.  It skips ``skip`` rows and keeps the next
``k``, numbered from 1.  By default the viewer and activity boards skip
nothing and the engagement and spam boards skip first place.

All boards come from one pass: the scores table is unpivoted to one row per
(board, channel) and ranked per board.  Spark plans the ``row_number`` filter
as a WindowGroupLimit, so each map task forwards only its best ``skip + k``
rows per board before the single exchange on ``board``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens import settings

BoardSpec = tuple[str, str, int]


def board_rows(latest: DataFrame, boards: Sequence[BoardSpec] = settings.BOARDS,
               k: int = settings.BOARD_SIZE, within: Sequence[str] = ()) -> DataFrame:
    """``board, rank, name, value`` for every board of ``boards``.

    ``boards`` lists ``(board name, score column, skip)``.  With ``within``,
    each value of these columns has boards of its own.
    """
    entries = F.array(*[
        F.struct(F.lit(name).alias("board"), F.col(score).cast("double").alias("value"),
                 F.lit(int(skip)).alias("skip"))
        for name, score, skip in boards
    ])
    ranked = (latest
              .select(*within, F.col("channel").alias("name"), F.explode(entries).alias("e"))
              .select(*within, "e.board", "name", "e.value", "e.skip")
              .withColumn("rn", F.row_number().over(
                  Window.partitionBy(*within, "board").orderBy(F.col("value").desc(), F.col("name").desc()))))
    # The literal bound lets Spark plan a WindowGroupLimit: each map task
    # keeps only its best rows per board before the exchange.
    bound = max(int(skip) for _, _, skip in boards) + k
    return (ranked.where(F.col("rn") <= F.lit(bound))
            .where((F.col("rn") > F.col("skip")) & (F.col("rn") <= F.col("skip") + F.lit(k)))
            .select(*within, "board", (F.col("rn") - F.col("skip")).cast("int").alias("rank"), "name", "value"))


def top_channels(latest: DataFrame, score: str, k: int = settings.BOARD_SIZE,
                 skip: int = 0) -> DataFrame:
    """One board: ``rank, name, value`` ordered by ``score``."""
    return board_rows(latest, [("board", score, skip)], k).drop("board")


def most_viewed(latest: DataFrame, k: int = settings.BOARD_SIZE, skip: int = 0) -> DataFrame:
    return top_channels(latest, "viewer_score", k, skip)


def most_active(latest: DataFrame, k: int = settings.BOARD_SIZE, skip: int = 0) -> DataFrame:
    return top_channels(latest, "activity_score", k, skip)


def most_engaged(latest: DataFrame, k: int = settings.BOARD_SIZE, skip: int = 1) -> DataFrame:
    return top_channels(latest, "engagement_score", k, skip)


def most_spammed(latest: DataFrame, k: int = settings.BOARD_SIZE, skip: int = 1) -> DataFrame:
    return top_channels(latest, "spam_score", k, skip)


def leaderboards(latest: DataFrame, k: int = settings.BOARD_SIZE) -> DataFrame:
    """All four boards in one result: ``board, rank, name, value``."""
    return board_rows(latest, settings.BOARDS, k)


def boards_json(boards: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """One JSON document ``{"top": [{name, value}, ...]}`` per board.

    ``names`` lists the boards to serve (default: the four boards); a board
    without rows gets an empty array.  A board holds at most ``k`` rows, so
    collecting it into one array is bounded.
    """
    names = list(names or [b[0] for b in settings.BOARDS])
    spark = boards.sparkSession
    wanted = spark.range(1).select(F.explode(F.array(*[F.lit(n) for n in names])).alias("board"))
    per_board = (boards.groupBy("board")
                 .agg(F.array_sort(F.collect_list(F.struct("rank", "name", "value"))).alias("rows")))
    top = F.transform(F.coalesce(F.col("rows"), F.array().cast("array<struct<rank:int,name:string,value:double>>")),
                      lambda r: F.struct(r["name"].alias("name"), r["value"].alias("value")))
    return (wanted.join(per_board, "board", "left")
            .select("board", F.to_json(F.struct(top.alias("top"))).alias("doc")))
