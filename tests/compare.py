"""Helpers comparing Spark results with reference rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("chat_lines", "chat_envelopes", "directory_pages", "status_archive",
          "history_requests", "board_resets")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                           for x in r))


def diff(got, expected, limit: int = 5) -> str:
    g, e = normalized(got), normalized(expected)
    if g == e:
        return ""
    gs, es = set(g), set(e)
    return (f"{len(g)} rows vs {len(e)} expected; only in result: {sorted(gs - es, key=str)[:limit]}; "
            f"missing: {sorted(es - gs, key=str)[:limit]}")
