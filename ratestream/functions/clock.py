"""Instants, local wall-clock hours and the lake's hour keys.

Every function here is independent of ``spark.sql.session.timeZone``: an
instant (``TIMESTAMP``) is first read as its UTC wall clock, then moved to the
named zone as a zone-less local time (``TIMESTAMP_NTZ``).
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_OFFSET = re.compile(r"(Z|[+-][0-9]{2}:?[0-9]{2})$")


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def ntz(value: str | dt.datetime | None) -> Column:
    """A local wall-clock literal (``TIMESTAMP_NTZ``) from text or a naive datetime."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def instant(value: str | dt.datetime | None) -> Column:
    """An instant literal (``TIMESTAMP``); text without an offset is read as UTC."""
    if value is None:
        return F.lit(None).cast("timestamp")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    text = value.strip()
    if not _OFFSET.search(text):
        text += "Z"
    return F.lit(text).cast("timestamp")


def utc_ntz(ts: Column) -> Column:
    """The UTC wall clock of an instant, as ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch_ntz())


def local_ntz(ts: Column, tz: str) -> Column:
    """The wall clock of an instant in zone ``tz``, as ``TIMESTAMP_NTZ``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_ntz(ts))


def utc_ntz_to_instant(wall: Column) -> Column:
    """A UTC wall clock (``TIMESTAMP_NTZ``) as the instant it names."""
    seconds = F.unix_date(wall.cast("date")).cast("long") * 86400 + F.hour(wall) * 3600 + F.minute(wall) * 60
    return F.timestamp_micros(seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), wall) * 1_000_000).cast("long"))


def floor_hour(local: Column) -> Column:
    """A zone-less time truncated to its hour, kept zone-less."""
    return F.make_timestamp_ntz(
        F.year(local), F.month(local), F.dayofmonth(local), F.hour(local), F.lit(0), F.lit(0)
    )


def hour_keys(local: Column) -> list[Column]:
    """Calendar parts of a local time, named as the lake's partition columns."""
    return [
        F.year(local).alias("year"),
        F.month(local).alias("month"),
        F.dayofmonth(local).alias("day"),
        F.hour(local).alias("hour"),
    ]


def hour_path(local: Column) -> Column:
    """The unpadded ``year/month/day/hour`` path of a local time, e.g. ``2023/10/29/1``."""
    return F.concat_ws(
        "/",
        F.year(local).cast("string"),
        F.month(local).cast("string"),
        F.dayofmonth(local).cast("string"),
        F.hour(local).cast("string"),
    )


def hour_label(hour_start: Column) -> Column:
    """A local hour as the ledger's ``yyyy-MM-dd HH:00:00`` text."""
    return F.concat(F.substring(hour_start.cast("string"), 1, 13), F.lit(":00:00"))


def hours_between(start: Column, end: Column) -> Column:
    """Wall-clock hours from one local hour to another, whatever the session's zone."""
    return F.date_diff(end, start) * 24 + F.hour(end) - F.hour(start)


def parse_hour_label(label: Column) -> Column:
    """The local hour named by a ``yyyy-MM-dd HH:00:00`` label; null for other text."""
    well_formed = F.when(label.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:00:00$"), label)
    return well_formed.try_cast("timestamp_ntz")


def dir_hour(year: str = "year", month: str = "month", day: str = "day", hour: str = "hour") -> Column:
    """The local hour named by a lake directory's partition values."""
    return F.try_make_timestamp_ntz(F.col(year), F.col(month), F.col(day), F.col(hour), F.lit(0), F.lit(0))
