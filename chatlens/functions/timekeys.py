"""Time column expressions.

All of them work on epoch arithmetic, so results are in UTC whatever the
session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000
HALF_DAY_MS = 43_200_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def millis_of_day(ts: Column | str) -> Column:
    """Milliseconds from the UTC midnight before ``ts`` (0 at midnight)."""
    return F.pmod(F.unix_millis(_col(ts)), F.lit(DAY_MS))


def utc_day_number(ts: Column | str) -> Column:
    """Days since 1970-01-01 of the UTC date of ``ts``."""
    ms = F.unix_millis(_col(ts))
    return ((ms - F.pmod(ms, F.lit(DAY_MS))) / F.lit(DAY_MS)).cast("int")


def date_key(ts: Column | str) -> Column:
    """UTC date of ``ts`` as ``yyyyMMdd`` text."""
    return F.date_format(F.date_from_unix_date(utc_day_number(ts)), "yyyyMMdd")


def day_offset(ts: Column | str, clock: str = "24h") -> Column:
    """Milliseconds from the UTC midnight of ``ts``'s date to ``ts``.

    ``clock="12h"`` reproduces stores that cleared only the 12-hour field of
    the calendar: the offset is then taken modulo twelve hours, so afternoon
    windows get the offsets of morning ones.
    """
    off = millis_of_day(ts)
    if clock == "12h":
        return F.pmod(off, F.lit(HALF_DAY_MS))
    if clock != "24h":
        raise ValueError(f"clock must be '24h' or '12h', not {clock!r}")
    return off


def key_midnight_millis(date: Column | str) -> Column:
    """Epoch milliseconds of the UTC midnight of a ``yyyyMMdd`` key.

    Malformed keys give null instead of failing the query.
    """
    d = _col(date)
    ok = d.rlike(r"^[0-9]{8}$")
    parsed = F.when(ok, F.try_to_timestamp(d, F.lit("yyyyMMdd")))
    days = F.unix_date(F.to_date(parsed))
    return days.cast("long") * F.lit(DAY_MS)


def point_timestamp(date: Column | str, time_ms: Column | str) -> Column:
    """Instant of a history point: UTC midnight of ``date`` plus ``time_ms``."""
    return F.timestamp_millis(key_midnight_millis(date) + _col(time_ms))


def iso_utc_millis(ts: Column | str) -> Column:
    """``ts`` as ``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC, truncated to milliseconds."""
    t = _col(ts)
    ms = millis_of_day(t)
    clock = F.format_string(
        "%02d:%02d:%02d.%03d",
        (ms / 3_600_000).cast("int"),
        F.pmod((ms / 60_000).cast("long"), F.lit(60)).cast("int"),
        F.pmod((ms / 1000).cast("long"), F.lit(60)).cast("int"),
        F.pmod(ms, F.lit(1000)).cast("int"),
    )
    day = F.date_format(F.date_from_unix_date(utc_day_number(t)), "yyyy-MM-dd")
    return F.concat(day, F.lit("T"), clock, F.lit("Z"))


def parse_iso_utc(text: Column | str) -> Column:
    """Instant of an ISO-8601 UTC text ending in ``Z``, else null.

    Accepts ``yyyy-MM-ddTHH:mm:ss`` with an optional fraction of a second.
    """
    t = _col(text)
    shape = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z\z")
    return F.when(shape, F.try_to_timestamp(t))
