"""Comparing a DataFrame with a DuckDB statement over the same Parquet tables."""

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["lake_ticks", "rate_messages", "tick_lines", "feed_polls", "progress_log", "stored_hour_stats", "events", "documents"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.7g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((str(k), norm(x)) for k, x in v.items()))
    return v


def multiset(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def duckdb_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_matches(df, folder, sql):
    cols, want = duckdb_rows(folder, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = multiset(df.collect())
    expected = multiset(want)
    assert got == expected, (list((got - expected).items())[:3], list((expected - got).items())[:3])
