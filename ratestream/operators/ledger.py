"""The progress ledger of the hourly roll-up.

Each ledger value is the next local hour to process; the roll-up appends
``h + 1 hour`` after it has written the statistics of hour ``h``, and only for
hours that had lake data. The high-water mark is the greatest value truncated
to its hour -- not the last one inserted -- so repeated and out-of-order
values are harmless.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratestream.functions.clock import dir_hour, floor_hour, ntz
from ratestream.schemas import HOUR_KEYS, LEDGER
from ratestream.sources.lake import hour_range_filter


def truncate_hour(value) -> dt.datetime | None:
    """A driver-side local time (datetime or ISO text) truncated to its hour; None stays None."""
    if value is None:
        return None
    if not isinstance(value, dt.datetime):
        value = dt.datetime.fromisoformat(str(value))
    return value.replace(minute=0, second=0, microsecond=0, tzinfo=None)


def ledger_mark(ledger: DataFrame) -> DataFrame:
    """One row: ``mark``, the greatest ledger value truncated to its hour (null if none).

    Truncation is monotone, so the greatest truncated value is the truncated
    greatest value: the plain ``max`` of the column is computed first, which a
    JDBC source pushes down to the database as one ``MAX`` query.
    """
    return ledger.agg(F.max("insert_timestamp").alias("_max")).select(floor_hour(F.col("_max")).alias("mark"))


def initial_mark(lake: DataFrame) -> DataFrame:
    """One row: ``first_hour``, the earliest local directory hour of the lake (null if empty)."""
    first = lake.agg(F.min(F.struct(*[F.col(k) for k in HOUR_KEYS])).alias("k"))
    return first.select(
        F.make_timestamp_ntz(F.col("k.year"), F.col("k.month"), F.col("k.day"), F.col("k.hour"), F.lit(0), F.lit(0)).alias("first_hour")
    )


def resolve_mark(ledger: DataFrame, lake: DataFrame, start=None) -> dt.datetime | None:
    """The hour the next run starts from, as a driver-side value.

    The ledger's mark; with none, ``start`` truncated to its hour; else the
    lake's earliest hour. It is a literal in the plans that follow, so the lake
    scan is pruned to the pending hours when the query is planned.
    """
    mark = ledger_mark(ledger).first()["mark"]
    if mark is not None:
        return truncate_hour(mark)
    if start is not None:
        return truncate_hour(start)
    return truncate_hour(initial_mark(lake).first()["first_hour"])


def pending_hours(spark: SparkSession, mark, end) -> DataFrame:
    """Local wall-clock hours ``mark <= h < end``, one hour apart; none when ``mark >= end``.

    The hours are generated in parallel from a range, one row per hour.
    """
    start, stop = truncate_hour(mark), truncate_hour(end)
    if start is None or stop is None or start >= stop:
        return spark.createDataFrame([], "hour_start timestamp_ntz")
    count = int((stop - start).total_seconds() // 3600)
    return spark.range(count).select(F.timestamp_add("HOUR", F.col("id"), ntz(start)).alias("hour_start"))


def closed_hours(lake: DataFrame, mark, end) -> DataFrame:
    """Lake rows filed under local hours ``mark <= h < end``, with ``hour_start`` = h."""
    start, stop = truncate_hour(mark), truncate_hour(end)
    if start is None:
        return lake.where(F.lit(False)).select("currency", "rate", "ts", dir_hour().alias("hour_start"))
    return lake.where(hour_range_filter(start, stop)).select("currency", "rate", "ts", dir_hour().alias("hour_start"))


def hours_with_data(lake: DataFrame, mark=None, end=None) -> DataFrame:
    """Distinct local directory hours holding at least one row, within the range if given."""
    ranged = lake.where(hour_range_filter(truncate_hour(mark), truncate_hour(end))) if (mark or end) else lake
    return ranged.select(*HOUR_KEYS).distinct().select(dir_hour().alias("hour_start"))


def hour_coverage(spark: SparkSession, lake: DataFrame, mark, end) -> DataFrame:
    """Each pending hour with ``has_data``: whether any lake row is filed under it."""
    pending = pending_hours(spark, mark, end)
    present = hours_with_data(lake, mark, end).withColumn("has_data", F.lit(True))
    return pending.join(present, "hour_start", "left").select(
        "hour_start", F.coalesce(F.col("has_data"), F.lit(False)).alias("has_data")
    )


def advance_marks(lake: DataFrame, mark, end) -> DataFrame:
    """Ledger values a run over ``[mark, end)`` appends: ``h + 1 hour`` per hour with data."""
    if truncate_hour(mark) is None:
        return lake.sparkSession.createDataFrame([], LEDGER)
    hours = hours_with_data(lake, mark, end)
    return hours.select(F.timestamp_add("HOUR", F.lit(1), F.col("hour_start")).alias("insert_timestamp"))


def seed_mark(ledger: DataFrame, lake: DataFrame, start=None) -> DataFrame:
    """The first ledger value for a ledger without a usable one; empty otherwise.

    ``start`` truncated to its hour if given, else the lake's earliest hour;
    nothing when neither exists.
    """
    spark = ledger.sparkSession
    if ledger_mark(ledger).first()["mark"] is not None:
        return spark.createDataFrame([], LEDGER)
    first = truncate_hour(start) if start is not None else truncate_hour(initial_mark(lake).first()["first_hour"])
    if first is None:
        return spark.createDataFrame([], LEDGER)
    return spark.range(1).select(ntz(first).alias("insert_timestamp"))


def skipped_hours(lake: DataFrame, ledger: DataFrame) -> DataFrame:
    """Hours before the mark that hold lake data but never got their ledger value.

    These are the hours a run skipped for good: a gap was followed by data,
    so the mark moved past them. ``rows`` counts the lake rows of each.
    """
    mark = ledger_mark(ledger).first()["mark"]
    spark = lake.sparkSession
    if mark is None:
        return spark.createDataFrame([], "hour_start timestamp_ntz, rows bigint")
    counts = (
        lake.where(hour_range_filter(None, truncate_hour(mark)))
        .groupBy(*HOUR_KEYS)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(dir_hour().alias("hour_start"), "rows")
    )
    recorded = ledger.select(
        F.timestamp_add("HOUR", F.lit(-1), floor_hour(F.col("insert_timestamp"))).alias("hour_start")
    ).where(F.col("hour_start").isNotNull())
    return counts.join(recorded, "hour_start", "left_anti")


def unrecorded_stored_hours(stored: DataFrame, ledger: DataFrame) -> DataFrame:
    """Stored statistics hours whose ledger value was never written (a half-finished run)."""
    counts = stored.where(F.col("hour_start").isNotNull()).groupBy("hour_start").agg(F.count(F.lit(1)).alias("rows"))
    recorded = ledger.select(
        F.timestamp_add("HOUR", F.lit(-1), floor_hour(F.col("insert_timestamp"))).alias("hour_start")
    ).where(F.col("hour_start").isNotNull())
    return counts.join(recorded, "hour_start", "left_anti")
