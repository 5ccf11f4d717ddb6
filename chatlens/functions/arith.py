"""Integer helpers for epoch arithmetic on columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def floor_div(a: Column, b: int) -> Column:
    """Exact floor division of a LONG column by a positive integer."""
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("long")


def int_range(first: Column, last: Column, step: int = 1) -> Column:
    """``[first, first + step, ..., last]``, empty when ``last < first``.

    ``sequence`` alone counts down when ``last < first``.
    """
    return (F.when(last >= first, F.sequence(first.cast("long"), last.cast("long"), F.lit(step).cast("long")))
            .otherwise(F.array().cast("array<long>")))
