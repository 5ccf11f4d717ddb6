"""Named queries replaying the boards over the stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.operators import replay as R
from chatlens.plans.consumer import status
from chatlens.sources import store, tables


def board_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """The four boards as they stood after each window close, resets honoured.

    The status rows are read several times by the replay, so they are
    materialised once in the checkpoint folder first.
    """
    rows = store.cut_lineage(status(spark, folder))
    return R.board_timeline(rows, tables.board_resets(spark, folder))


def board_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Only the board places that changed at each window close."""
    rows = store.cut_lineage(status(spark, folder))
    timeline = store.cut_lineage(R.board_timeline(rows, tables.board_resets(spark, folder)))
    return R.board_changes(timeline, rows.select(F.col("window_end").alias("as_of")))
