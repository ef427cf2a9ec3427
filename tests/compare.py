"""Normalize Spark and DuckDB results to plain Python values and compare them as multisets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["feed_specs", "feed_pages", "chat_turns", "prompt_jobs", "completion_log", "stream_bodies", "chunk_log"]


def norm(v):
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict(recursive=False).items()))
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of_spark(df):
    cols = df.columns
    return cols, [tuple(norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_duckdb(sql: str, folder: str, cols):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    out = res.fetchall()
    idx = [names.index(c) for c in cols]
    return names, [tuple(norm(r[i]) for i in idx) for r in out]


def diff(expected, got, limit=5):
    """Rows only in one side, as two short lists (empty when equal as multisets)."""
    from collections import Counter

    e, g = Counter(expected), Counter(got)
    missing = list((e - g).elements())[:limit]
    extra = list((g - e).elements())[:limit]
    return missing, extra
