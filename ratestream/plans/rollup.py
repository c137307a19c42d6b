"""The incremental hourly roll-up and the jobs that maintain the statistics table.

A run reads the ledger's mark, aggregates every closed local hour from the
mark up to the hour of ``now`` in **one** grouped aggregation (never a loop
over hours), appends the statistics that are not yet stored, and only then
appends the ledger values of the hours that had data. Because the append is
an insert-only merge on (hour_start, currency), a run repeated after a crash
between the two writes adds no duplicate, and a second run with the same
``now`` adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratestream import DEFAULT_TZ
from ratestream.functions.clock import local_ntz, ntz
from ratestream.operators.conform import conform_stats
from ratestream.operators.ledger import truncate_hour, closed_hours, resolve_mark
from ratestream.operators.reconcile import first_inserts
from ratestream.operators.stats import rate_stats
from ratestream.session import checkpoint_root
from ratestream.sinks.days import DayTable, days_between

KEY = ["hour_start", "currency"]
STAT_COLUMNS = ["hour_start", "currency", "average_rate", "min_rate", "max_rate"]


def rollup_hours(lake: DataFrame, mark, end) -> DataFrame:
    """Statistics of every lake hour ``mark <= h < end`` (directory hours, local)."""
    ticks = closed_hours(lake, mark, end)
    return rate_stats(ticks, by=["hour_start"]).select(*STAT_COLUMNS)


def incremental_rollup(lake: DataFrame, ledger: DataFrame, now, start=None) -> DataFrame:
    """Statistics of every closed hour from the ledger mark to the hour of ``now``; writes nothing.

    Rolling up ``[a, b)`` and then ``[b, c)`` gives the rows of ``[a, c)``.
    """
    mark = resolve_mark(ledger, lake, start)
    end = truncate_hour(now)
    if mark is None or mark >= end:
        return rollup_hours(lake, None, end)
    return rollup_hours(lake, mark, end)


def _frozen(df: DataFrame) -> DataFrame:
    """Materialise a small result once so both sinks and the caller see the same rows."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_rows(stats: DataFrame, stored: DataFrame, from_hour=None, to_hour=None) -> DataFrame:
    """Statistics rows whose (hour_start, currency) is not in ``stored`` (exact equality).

    Stored rows with a null hour_start match nothing; a null currency matches
    itself, so a rerun does not append its rows again. The stored side is cut to the hours being written first, so the
    anti-join's build side stays the size of one run.
    """
    keys = stored.select(*(F.col(c).alias(c) for c in KEY)).where(F.col("hour_start").isNotNull())
    if from_hour is not None:
        keys = keys.where(F.col("hour_start") >= ntz(truncate_hour(from_hour)))
    if to_hour is not None:
        keys = keys.where(F.col("hour_start") < ntz(truncate_hour(to_hour)))
    same = (stats["hour_start"] == keys["hour_start"]) & stats["currency"].eqNullSafe(keys["currency"])
    return stats.join(keys, same, "left_anti")


def append_once(stats: DataFrame, stats_table) -> DataFrame:
    """Insert-only merge of hourly statistics into the table; returns the rows appended."""
    appended = _frozen(new_rows(stats, stats_table.read()))
    stats_table.append(appended)
    return appended


def rollup_run(
    spark: SparkSession,
    lake: DataFrame,
    ledger_table,
    stats_table,
    now,
    start=None,
    tz: str = DEFAULT_TZ,
) -> tuple[DataFrame, DataFrame]:
    """One roll-up run: append new statistics, then the ledger values; returns (stats, marks)."""
    ledger = ledger_table.read()
    mark = resolve_mark(ledger, lake, start)
    end = truncate_hour(now)
    if mark is None or mark >= end:
        empty = spark.createDataFrame([], "insert_timestamp timestamp_ntz")
        return rollup_hours(lake, None, end), empty
    stats = _frozen(rollup_hours(lake, mark, end))
    appended = _frozen(new_rows(stats, stats_table.read(), mark, end))
    stats_table.append(appended.withColumn("insert_date", local_ntz(F.current_timestamp(), tz)))
    # Every hour with lake rows has at least one statistics row.
    marks = _record_hours(stats, ledger_table)
    return appended, marks


def _record_hours(stats: DataFrame, ledger_table) -> DataFrame:
    """Append the ledger value of every hour in ``stats``, in one file: either all of a run's hours are recorded or none."""
    marks = stats.select(F.timestamp_add("HOUR", F.lit(1), F.col("hour_start")).alias("insert_timestamp")).distinct()
    ledger_table.append(marks.coalesce(1))
    return marks


def rollup_to_sql(lake: DataFrame, ledger_table, stats_table, refused_table, now, start=None, tz: str = DEFAULT_TZ) -> DataFrame:
    """Roll up closed hours into the SQL statistics table under its column rules; returns the table.

    Rows that the table would refuse go to ``refused_table``, so one bad code
    never fails a whole append. Three outputs are written one after the other:
    accepted rows, refused rows, the ledger. Each of the first two leaves out
    what an earlier run already wrote for the same hours, and the ledger comes
    last, so a run that is repeated after a crash at any point completes the
    outputs without a duplicate.
    """
    mark, end = resolve_mark(ledger_table.read(), lake, start), truncate_hour(now)
    if mark is not None and mark < end:
        stats = _frozen(conform_stats(rollup_hours(lake, mark, end), tz))
        for table, rows in ((stats_table, stats.where("accepted")), (refused_table, stats.where("not accepted"))):
            written = table.read().withColumnRenamed("ts", "hour_start")
            table.append(_frozen(new_rows(rows, written, mark, end).drop("hour_start", "accepted")))
        _record_hours(stats, ledger_table)
    return stats_table.read()


def catch_up(
    spark: SparkSession,
    lake: DataFrame,
    ledger_table,
    stats_table,
    final_now,
    step_hours: int = 24,
    start=None,
    tz: str = DEFAULT_TZ,
) -> DataFrame:
    """Catch up a long outage in runs of ``step_hours`` each, every run reading what the last one left.

    The clock of run k is ``mark + k * step`` (capped at ``final_now``); the
    runs stop after the one at ``final_now``. Returns every appended row; the
    result and the ledger equal those of one run at ``final_now``.
    """
    final = truncate_hour(final_now)
    mark = resolve_mark(ledger_table.read(), lake, start)
    if mark is None:
        return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in [
            ("hour_start", "timestamp_ntz"), ("currency", "string"), ("average_rate", "double"),
            ("min_rate", "float"), ("max_rate", "float")]))
    appended = []
    k = 1
    while True:
        now = min(mark + dt.timedelta(hours=step_hours * k), final)
        rows, _ = rollup_run(spark, lake, ledger_table, stats_table, now, start, tz)
        appended.append(rows)
        if now >= final:
            break
        k += 1
    result = appended[0]
    for rows in appended[1:]:
        result = result.unionByName(rows)
    return result


def backfill(lake: DataFrame, stats_table, from_hour, to_hour, tz: str = DEFAULT_TZ) -> DataFrame:
    """Recompute ``[from_hour, to_hour)`` from the lake and replace those hours in the table.

    Stored rows outside the range (and legacy rows without an hour) stay as
    they are; the ledger is not touched. Running it twice gives the same table.
    Returns the table's statistics columns after the merge.
    """
    start, end = truncate_hour(from_hour), truncate_hour(to_hour)
    fresh = rollup_hours(lake, start, end).withColumn("insert_date", local_ntz(F.current_timestamp(), tz))
    stored = stats_table.read()
    inside = (F.col("hour_start") >= ntz(start)) & (F.col("hour_start") < ntz(end))
    kept = stored.where(F.col("hour_start").isNull() | ~inside)
    top = stored.agg(F.max("id")).first()[0] or 0
    fresh = fresh.withColumn("id", F.monotonically_increasing_id() + F.lit(top + 1))
    merged = kept.unionByName(fresh.select(*stored.columns))
    stats_table.replace(merged)
    return stats_table.read().select(*STAT_COLUMNS)


def backfill_days(lake: DataFrame, stats_table: DayTable, from_hour, to_hour, tz: str = DEFAULT_TZ) -> DataFrame:
    """As :func:`backfill`, for a table filed by day: only the days of the range are read and written again."""
    start, end = truncate_hour(from_hour), truncate_hour(to_hour)
    if start < end:
        days = days_between(start, end)
        top = stats_table.read().agg(F.max("id")).first()[0] or 0
        fresh = rollup_hours(lake, start, end).withColumn("insert_date", local_ntz(F.current_timestamp(), tz))
        fresh = fresh.withColumn("id", F.monotonically_increasing_id() + F.lit(top + 1))
        kept = stats_table.read(days).where((F.col("hour_start") < ntz(start)) | (F.col("hour_start") >= ntz(end)))
        stats_table.replace_days(kept.unionByName(fresh), emptied=days)
    return stats_table.read().select(*STAT_COLUMNS)


def dedupe_table(stats_table) -> DataFrame:
    """Rewrite the statistics table keeping the first insert of each (hour_start, currency)."""
    stats_table.replace(first_inserts(stats_table.read()))
    return stats_table.read()

