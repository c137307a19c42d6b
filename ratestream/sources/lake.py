"""Reading the hourly tick lake.

Two directory layouts are supported:

* ``hive``: ``root/year=2023/month=10/day=29/hour=1/`` -- Spark's own
  partition layout.
* ``positional``: ``root/2023/10/29/1/`` -- unpadded numbers without names.
  The hour keys are taken from each file's path. Folders whose names are not
  numbers, such as a stream checkpoint under ``root/metadata``, are never read.

A range of hours is looked up level by level, so a scan of one day lists that
day and the few folders above it, however old the lake is.

JSON Lines files are read with an explicit schema (nothing is inferred) and
written with a six-digit fraction, so instants keep their microseconds.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratestream.functions.clock import dir_hour, ntz
from ratestream.schemas import HOUR_KEYS, LAKE_TICK, TICK
from ratestream.sources.files import list_dirs, path_exists

# Instants in JSON Lines lake files: ISO 8601 with an offset; written with six fraction digits,
# read with any fraction (or none), so files of writers that keep milliseconds read too.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
JSON_OPTIONS = {"timestampFormat": JSON_TIMESTAMP_FORMAT, "timeZone": "UTC"}

# The least and greatest month, day and hour that a year can hold.
FIRST_HOUR, LAST_HOUR = (0, 1, 1, 0), (9999, 12, 31, 23)

_POSITIONAL_FILE = r"/([0-9]+)/([0-9]+)/([0-9]+)/([0-9]+)/[^/]+$"


def _as_datetime(value) -> dt.datetime | None:
    if value is None or isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value))


def _reader(spark: SparkSession, fmt: str, schema):
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "json":
        reader = reader.options(**JSON_OPTIONS)
    return reader


def hour_range_filter(from_hour=None, to_hour=None):
    """Predicate ``from_hour <= directory hour < to_hour`` on the hour keys.

    The year bounds are plain comparisons, so they also reach Parquet
    row-group statistics when the hour keys are data columns.
    """
    start, end = _as_datetime(from_hour), _as_datetime(to_hour)
    cond = F.lit(True)
    hour = dir_hour()
    if start is not None:
        cond = cond & (F.col("year") >= start.year) & (hour >= ntz(start))
    if end is not None:
        cond = cond & (F.col("year") <= end.year) & (hour < ntz(end))
    return cond


def _first_hour(time: dt.datetime | None, default: int) -> tuple[int, ...]:
    """Year, month, day and hour of the first full hour at or after a time."""
    if time is None:
        return (default,)
    hour = time.replace(minute=0, second=0, microsecond=0)
    return (hour if hour == time else hour + dt.timedelta(hours=1)).timetuple()[:4]


def hour_folders(spark: SparkSession, root: str, layout: str, from_hour: dt.datetime | None, to_hour: dt.datetime | None) -> list[str]:
    """Folders of a lake that hold the hours ``from_hour <= h < to_hour``.

    Only folders that overlap the range are opened. In the hive layout, one
    that lies inside the range is returned as a whole.
    """
    start, end = _first_hour(from_hour, 0), _first_hour(to_hour, 10_000)
    found, level = [], [(root.rstrip("/"), ())]
    for depth, key in enumerate(HOUR_KEYS, 1):
        name = f"{key}=" if layout == "hive" else ""
        folders = [(folder, keys) for path, keys in level for folder in list_dirs(spark, f"{path}/{name}[0-9]*")]
        level = []
        for folder, keys in folders:
            number = folder.rsplit("/", 1)[1].removeprefix(name)
            if not number.isdecimal():
                continue
            keys = (*keys, int(number))
            first, last = (*keys, *FIRST_HOUR[depth:]), (*keys, *LAST_HOUR[depth:])
            if start <= first and last < end and (layout == "hive" or depth == 4):
                found.append(folder)
            elif last >= start and first < end:
                level.append((folder, keys))
    return found


def _empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LAKE_TICK)


def read_lake(
    spark: SparkSession,
    root: str,
    fmt: str = "json",
    layout: str = "hive",
    from_hour=None,
    to_hour=None,
) -> DataFrame:
    """Ticks of a lake root with their directory hour keys.

    ``from_hour`` and ``to_hour`` (local, end exclusive) restrict the scan to
    the hour directories inside the range. Missing hours, empty directories
    and empty files give no rows and no error.
    """
    if layout not in ("hive", "positional"):
        raise ValueError(f"unknown lake layout {layout!r}")
    start, end = _as_datetime(from_hour), _as_datetime(to_hour)
    if layout == "hive":
        reader = _reader(spark, fmt, LAKE_TICK)
        # A stream's root is read through its commit log, which names the files without listing folders.
        if (start is None and end is None) or path_exists(spark, f"{root.rstrip('/')}/_spark_metadata"):
            lake = reader.load(root)
        else:
            folders = hour_folders(spark, root, layout, start, end)
            lake = reader.option("basePath", root).load(folders) if folders else _empty(spark)
        return lake.where(hour_range_filter(start, end)).select(*LAKE_TICK.names)
    paths = hour_folders(spark, root, layout, start, end)
    if not paths:
        return _empty(spark)
    ticks = _reader(spark, fmt, TICK).load(paths)
    file_path = F.col("_metadata.file_path")
    keys = [F.regexp_extract(file_path, _POSITIONAL_FILE, i + 1).cast("int").alias(k) for i, k in enumerate(HOUR_KEYS)]
    return ticks.select("currency", "rate", "ts", *keys)


def read_lake_roots(spark: SparkSession, roots: list[tuple[str, str, str]], from_hour=None, to_hour=None) -> DataFrame:
    """Several lake roots, each ``(root, fmt, layout)``, as one relation (union all by name)."""
    parts = [read_lake(spark, root, fmt, layout, from_hour, to_hour) for root, fmt, layout in roots]
    if not parts:
        return _empty(spark)
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def preview_file(spark: SparkSession, path: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows of one Parquet file, with the file's own schema."""
    return spark.read.parquet(path).limit(n)
