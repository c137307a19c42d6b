"""Corrected statistics for hours whose files arrive late.

Files of ticks can be dropped hours after the ticks were made, when the
statistics of their hours are already published. Each run takes in the files
modified since the run before it and corrects only the hours that they touch.
Stored summaries (sum, count, least and greatest rate) take up the new ticks,
so no earlier file is read again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, LongType, StringType, StructField, StructType, TimestampNTZType, TimestampType
from pyspark.sql.window import Window

from ratestream import DEFAULT_TZ
from ratestream.functions.clock import floor_hour, local_ntz
from ratestream.functions.rates import float_rate
from ratestream.operators.ticks import split_tick_lines
from ratestream.plans.line_reports import PARSE_TICK_LINES_SQL
from ratestream.plans.oracle import FLOAT_RATE, LOCAL_TEMPLATE
from ratestream.session import checkpoint_root
from ratestream.sinks.days import DayTable, day_of
from ratestream.sources.tables import read_table

SUMMARY = StructType([
    StructField("run_at", TimestampType()),
    StructField("hour_start", TimestampNTZType()),
    StructField("currency", StringType()),
    StructField("total", DoubleType()),
    StructField("rated", LongType()),
    StructField("min_rate", FloatType()),
    StructField("max_rate", FloatType()),
])
MERGED = {"total": F.sum, "rated": F.sum, "min_rate": F.min, "max_rate": F.max}


def summaries(lines: DataFrame, by: Sequence[str], tz: str = DEFAULT_TZ) -> DataFrame:
    """Sum, count, least and greatest float rate of the ticks in the lines, per ``by``, local hour and currency."""
    hour = floor_hour(local_ntz(F.col("ts"), tz)).alias("hour_start")
    ticks = split_tick_lines(lines).where("is_tick").select(*by, hour, "currency", float_rate(F.col("rate")).alias("rate"))
    rate = F.col("rate")
    return ticks.groupBy(*by, "hour_start", "currency").agg(
        F.sum(rate).alias("total"), F.count(rate).alias("rated"), F.min(rate).alias("min_rate"), F.max(rate).alias("max_rate")
    )


def as_statistics(rows: DataFrame) -> DataFrame:
    return rows.select("run_at", "hour_start", "currency", F.try_divide("total", "rated").alias("average_rate"), "min_rate", "max_rate")


def take_in_late_files(lines: DataFrame, table: DayTable, run_at: dt.datetime, tz: str = DEFAULT_TZ) -> DataFrame:
    """Correct the table by the files modified before ``run_at`` that no earlier run took; returns its statistics.

    The corrected days and the time up to which files were taken are committed
    together, so a run that is repeated, after a crash or not, changes nothing.
    A file counts by its modification time and must be visible by then.
    """
    since = table.taken_until()
    if since is not None and since >= run_at:
        return as_statistics(table.read())
    new = lines.where(F.col("file_modified") < F.lit(run_at))
    if since is not None:
        new = new.where(F.col("file_modified") >= F.lit(since))
    checkpoint_root(lines.sparkSession)
    fresh = summaries(new, [], tz).withColumn("run_at", F.lit(run_at)).checkpoint()
    days = [row.day for row in fresh.select(day_of().alias("day")).distinct().collect()]
    both = table.read(days).unionByName(fresh)
    merged = both.groupBy("hour_start", "currency").agg(F.max("run_at").alias("run_at"), *(how(c).alias(c) for c, how in MERGED.items()))
    table.replace_days(merged, taken_until=run_at)
    return as_statistics(table.read())


def revisions(lines: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Every correction that hourly runs publish over the history of the files, in one pass.

    The ticks are reduced to one row per run, hour and currency before the
    running totals, so a busy currency is no heavier there than any other.
    """
    next_hour = F.timestamp_seconds(F.expr("(unix_seconds(file_modified) div 3600 + 1) * 3600"))
    touched = summaries(lines.withColumn("run_at", next_hour), ["run_at"], tz)
    so_far = Window.partitionBy("hour_start", "currency").orderBy("run_at").rowsBetween(Window.unboundedPreceding, 0)
    return as_statistics(touched.select("run_at", "hour_start", "currency", *(how(c).over(so_far).alias(c) for c, how in MERGED.items())))


def late_file_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly statistics as corrected by each run that found new files."""
    return revisions(read_table(spark, folder, "tick_lines"))


LATE_FILE_REVISIONS_SQL = f"""
WITH ticks AS (SELECT date_trunc('hour', file_modified) + INTERVAL 1 HOUR AS run_at,
                      date_trunc('hour', {LOCAL_TEMPLATE.format(c="ts")}) AS hour_start, currency, {FLOAT_RATE} AS rate
               FROM ({PARSE_TICK_LINES_SQL}) JOIN tick_lines USING (file_name, line_no)),
touched AS (SELECT DISTINCT run_at, hour_start, currency FROM ticks)
SELECT n.run_at, n.hour_start, n.currency, avg(t.rate::DOUBLE) AS average_rate, min(t.rate) AS min_rate, max(t.rate) AS max_rate
FROM touched n JOIN ticks t ON t.run_at <= n.run_at AND t.hour_start = n.hour_start AND t.currency = n.currency
GROUP BY ALL
"""
