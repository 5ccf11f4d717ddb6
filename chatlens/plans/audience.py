"""Named queries about who writes in followed channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatlens.operators import audience as A
from chatlens.plans.producer import enrich_chat_lines


def audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Which followed channels share their chatters, and how strongly."""
    return A.audience_overlap(enrich_chat_lines(spark, folder))
