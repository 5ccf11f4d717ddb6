"""Consecutive numbering and interval (as-of) joins without a global sort.

``row_number()`` over a window without ``partitionBy`` moves every row into
one task.  :func:`number_rows` instead ranks rows inside coarse, ordered
buckets (for example the day of a timestamp) and adds the number of rows of
all earlier buckets: only one row per bucket meets in a single task.

:func:`interval_join` matches each row of a fact table with the row of an
interval table whose ``[start, end)`` contains the fact's time.  Intervals
are exploded into the fixed-width time buckets they overlap and joined on
``(key, bucket)``, so a busy key spreads over as many join keys as it has
buckets, and the fan-out of an interval is bounded by its length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.arith import MICROS, floor_div

_US = MICROS


def number_rows(df: DataFrame, bucket: Column, order: Sequence[Column | str],
                name: str = "n") -> DataFrame:
    """Adds ``name`` = 1, 2, ... in ``order``, which must sort by ``bucket`` first.

    ``bucket`` is a coarse column whose order agrees with ``order`` (such as
    the date of the ordering timestamp).  Each bucket is ranked on its own;
    its offset is the running total of the sizes of earlier buckets, computed
    over one small row per bucket.
    """
    tagged = df.withColumn("__bucket", bucket)
    sizes = tagged.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__size"))
    offsets = sizes.select(
        "__bucket",
        (F.sum("__size").over(Window.orderBy("__bucket")) - F.col("__size")).alias("__offset"))
    ranked = tagged.withColumn(
        "__local", F.row_number().over(Window.partitionBy("__bucket").orderBy(*order)))
    return (ranked.join(offsets, "__bucket")
            .withColumn(name, (F.col("__offset") + F.col("__local")).cast("int"))
            .drop("__bucket", "__local", "__offset"))


def next_in_time(df: DataFrame, keys: Sequence[str], ts_col: str, name: str,
                 coarse: Column | None = None) -> DataFrame:
    """Adds ``name``: the next ``ts_col`` of the same ``keys`` (null for the last).

    A plain ``lead`` over ``partitionBy(keys)`` sorts a key's whole history in
    one task.  Here the lead runs per key and coarse period (by default the
    UTC day of ``ts_col``); a row that is last in its period takes the first
    time of the key's next active period, found by a second lead over one
    row per key and period.
    """
    period = coarse if coarse is not None else floor_div(F.unix_micros(F.col(ts_col)), 86_400 * _US)
    tagged = df.withColumn("__period", period)
    inner = tagged.withColumn(
        name, F.lead(ts_col).over(Window.partitionBy(*keys, "__period").orderBy(ts_col)))
    firsts = (tagged.groupBy(*keys, "__period").agg(F.min(ts_col).alias("__first"))
              .withColumn("__next_first",
                          F.lead("__first").over(Window.partitionBy(*keys).orderBy("__period")))
              .drop("__first"))
    return (inner.join(firsts, [*keys, "__period"], "left")
            .withColumn(name, F.coalesce(F.col(name), F.col("__next_first")))
            .drop("__period", "__next_first"))


def time_bucket(ts: Column | str, bucket_s: int) -> Column:
    t = F.col(ts) if isinstance(ts, str) else ts
    return floor_div(F.unix_micros(t), bucket_s * _US)


def interval_join(facts: DataFrame, ts_col: str, intervals: DataFrame, start_col: str,
                  end_col: str, keys: Sequence[str], bucket_s: int,
                  how: str = "left") -> DataFrame:
    """Facts with the columns of the interval containing their time.

    ``intervals`` must not overlap per key; ``end_col`` may be null for an
    interval that is still open.  Open intervals reach the bucket of the
    latest interval bound, and facts after it are folded into that bucket,
    so no fact is lost and no interval is exploded without limit.  With
    ``how="left"`` unmatched facts keep null interval columns.
    """
    us = bucket_s * _US
    last_bound = intervals.select(
        F.max(F.greatest(F.col(start_col), F.col(end_col)))).scalar()
    cap = floor_div(F.unix_micros(last_bound), us)
    first_b = floor_div(F.unix_micros(F.col(start_col)), us)
    last_b = F.coalesce(floor_div(F.unix_micros(F.col(end_col)) - 1, us), cap)
    exploded = intervals.withColumn(
        "__b", F.explode(F.sequence(first_b, F.greatest(first_b, last_b)))).alias("__i")
    tagged = facts.withColumn("__fb", F.least(time_bucket(ts_col, bucket_s), cap)).alias("__f")

    def f(c: str) -> Column:
        return F.col(f"__f.{c}")

    def i(c: str) -> Column:
        return F.col(f"__i.{c}")

    cond = f("__fb") == i("__b")
    for k in keys:
        cond = cond & (f(k) == i(k))
    cond = cond & (i(start_col) <= f(ts_col)) & (i(end_col).isNull() | (f(ts_col) < i(end_col)))
    joined = tagged.join(exploded, cond, how)
    extra = [i(c).alias(c) for c in intervals.columns if c not in set(keys)]
    return joined.select(*[f(c).alias(c) for c in facts.columns], *extra)
