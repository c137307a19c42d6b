"""Small builders shared by the tests."""

import datetime as dt

from ratestream.schemas import LAKE_TICK, TICK
from ratestream.sinks.lake import with_hour_keys


def utc(text):
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00"))


def ticks(spark, rows):
    """Ticks from (currency, rate, iso instant) rows."""
    return spark.createDataFrame([(c, r, None if t is None else utc(t)) for c, r, t in rows], TICK)


def lake(spark, rows, tz="Asia/Jerusalem"):
    """A lake relation filed by the local hour of each tick's instant."""
    return with_hour_keys(ticks(spark, rows), tz)


def lake_rows(spark, rows):
    """A lake relation from (currency, rate, iso instant, year, month, day, hour) rows."""
    return spark.createDataFrame([(c, r, None if t is None else utc(t), y, m, d, h) for c, r, t, y, m, d, h in rows], LAKE_TICK)


def ntz_rows(spark, values, name="insert_timestamp"):
    return spark.createDataFrame([(v,) for v in values], f"{name} timestamp_ntz")


def as_set(df, *cols):
    out = set()
    for row in df.select(*cols).collect():
        out.add(tuple(row))
    return out


def hour(text):
    return dt.datetime.fromisoformat(text)


def rounded(df):
    """Rows with floats rounded, sorted with nulls first."""
    rows = [tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in df.collect()]
    return sorted(rows, key=lambda r: tuple((v is not None, str(v)) for v in r))


__all__ = ["as_set", "hour", "lake", "lake_rows", "ntz_rows", "rounded", "ticks", "utc"]
