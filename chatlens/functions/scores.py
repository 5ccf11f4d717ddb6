"""Score and metric column expressions of the boards and the graph."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatlens import settings

INF = float("inf")


def _d(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def messages_per_minute_factor(size_s: int) -> float:
    """Factor turning a window's message count into messages per minute."""
    return 60.0 / size_s


def viewer_score(viewers: Column | str = "viewers") -> Column:
    return _d(viewers)


def activity_score(count: Column | str = "count") -> Column:
    return _d(count)


def engagement_score(count: Column | str = "count", viewers: Column | str = "viewers",
                     size_s: int = settings.WINDOW_SIZE_S) -> Column:
    """Messages per minute per 1,000 viewers, floored, as a double.

    Evaluated in double precision in the order ``(count * (60/size)) /
    (viewers / 1000)``, so 7 messages for 70 viewers score 199, not 200.
    Zero viewers score +Infinity.
    """
    v = _d(viewers)
    rate = (_d(count) * F.lit(messages_per_minute_factor(size_s))) / (v / F.lit(1000.0))
    return F.when(v == 0.0, F.lit(INF)).otherwise(F.floor(rate).cast("double"))


def spam_score(words: Column | str = "messageLength", count: Column | str = "count") -> Column:
    """Mean words per message, floored, as a double; a window is never empty."""
    return F.floor(_d(words) / _d(count)).cast("double")


def ieee_divide(num: Column, den: Column) -> Column:
    """``num / den`` with IEEE results for a zero divisor: +/-Infinity or NaN.

    Spark's ANSI division fails on a zero divisor, so it is guarded here.
    """
    return (
        F.when(den != 0.0, num / den)
        .when(num > 0.0, F.lit(INF))
        .when(num < 0.0, F.lit(-INF))
        .when(num.isNotNull() & den.isNotNull(), F.lit(float("nan")))
    )


def engagement_rate(count: Column | str = "count", viewers: Column | str = "viewers",
                    size_s: int = settings.WINDOW_SIZE_S) -> Column:
    """Unfloored engagement of the graph: count * (60/size) / (viewers/1000)."""
    return ieee_divide(_d(count) * F.lit(messages_per_minute_factor(size_s)),
                       _d(viewers) / F.lit(1000.0))


def words_per_message(words: Column | str = "messageLength", count: Column | str = "count") -> Column:
    """Unfloored mean words per message of the graph."""
    return ieee_divide(_d(words), _d(count))


def score_columns(size_s: int = settings.WINDOW_SIZE_S) -> list[Column]:
    """The four board scores of a status row, named as in the scores table."""
    return [
        viewer_score().alias("viewer_score"),
        activity_score().alias("activity_score"),
        engagement_score(size_s=size_s).alias("engagement_score"),
        spam_score().alias("spam_score"),
    ]


# Graph metrics: name -> value of a history row, unfloored.
def metric_columns(size_s: int = settings.WINDOW_SIZE_S) -> dict[str, Column]:
    return {
        "viewers": _d("viewers"),
        "activity": _d("count"),
        "engagement": engagement_rate(size_s=size_s),
        "spam": words_per_message(),
    }
