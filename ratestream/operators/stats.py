"""Rate statistics per currency, over any grouping of ticks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratestream.functions.clock import dir_hour
from ratestream.functions.rates import float_rate
from ratestream.schemas import HOUR_KEYS


def rate_aggregates(rate: Column) -> list[Column]:
    """Mean, least and greatest of a float rate; nulls are ignored and NaN wins."""
    return [
        F.avg(rate).alias("average_rate"),
        F.min(rate).alias("min_rate"),
        F.max(rate).alias("max_rate"),
    ]


def rate_stats(ticks: DataFrame, by: Sequence[str] = (), rate_col: str = "rate") -> DataFrame:
    """``average_rate``, ``min_rate`` and ``max_rate`` of the float rate per ``by`` columns and currency.

    The rate text is narrowed to a 32-bit float first. Repeats count, a
    currency whose rates are all junk gives a row of nulls, and a null
    currency is a group of its own. The aggregation is partial on the map
    side, so a hot currency costs one buffer per task before the shuffle.
    """
    keys = list(by) + ["currency"]
    # The float is computed once per row in a projection, not once per aggregate.
    typed = ticks.select(*keys, float_rate(F.col(rate_col)).alias("_rate"))
    return typed.groupBy(*keys).agg(*rate_aggregates(F.col("_rate")))


def hourly_stats(lake: DataFrame) -> DataFrame:
    """Rate statistics per currency and local directory hour of the lake.

    Grouping is on the integer hour keys; ``hour_start`` is formed after the
    aggregation, once per group. Late ticks count in the hour they were filed
    under, and both passes of the repeated autumn hour share one directory.
    """
    stats = rate_stats(lake, by=HOUR_KEYS)
    return stats.select(dir_hour().alias("hour_start"), "currency", "average_rate", "min_rate", "max_rate")


def close_rates(lake: DataFrame) -> DataFrame:
    """Closing rate per currency and local directory hour: the rate of the latest tick.

    Ties on the instant go to the greatest rate text, a null rate ranking
    lowest. Rows without an instant are ignored.
    """
    timed = lake.where(F.col("ts").isNotNull())
    last = F.max(F.struct(F.col("ts"), F.col("rate"))).alias("last")
    closes = timed.groupBy(*HOUR_KEYS, "currency").agg(last)
    return closes.select(
        dir_hour().alias("hour_start"),
        "currency",
        F.col("last.ts").alias("close_ts"),
        F.col("last.rate").alias("close_rate"),
    )


def hourly_stats_by_time(ticks: DataFrame, tz: str, time_col: str = "ts") -> DataFrame:
    """Rate statistics per currency and local hour of each tick's own instant.

    For ticks that carry no directory hour (topic history, rebuilt feeds):
    the repeated autumn hour is one group, as in the lake.
    """
    from ratestream.functions.clock import floor_hour, local_ntz

    hour = floor_hour(local_ntz(F.col(time_col), tz)).alias("hour_start")
    stats = rate_stats(ticks.select(hour, "currency", "rate"), by=["hour_start"])
    return stats.select("hour_start", "currency", "average_rate", "min_rate", "max_rate")


def hourly_snapshots(ticks: DataFrame, tz: str, time_col: str = "ts") -> DataFrame:
    """One snapshot per local hour: a JSON object of each currency's latest rate text in that hour.

    The latest tick per (hour, currency) comes from a partial ``max`` over
    ``(ts, rate)``; only then are an hour's currencies gathered into one map,
    so an hour's snapshot holds one entry per currency however many ticks it
    had. A null code cannot be a JSON key and is left out.
    """
    from ratestream.functions.clock import floor_hour, local_ntz

    hour = floor_hour(local_ntz(F.col(time_col), tz)).alias("hour_start")
    latest = (
        ticks.where(F.col("currency").isNotNull())
        .select(hour, "currency", "rate", F.col(time_col).alias("_t"))
        .groupBy("hour_start", "currency")
        .agg(F.max(F.struct("_t", "rate")).alias("last"))
    )
    snapshots = latest.groupBy("hour_start").agg(
        F.map_from_entries(F.collect_list(F.struct("currency", F.col("last.rate")))).alias("rates")
    )
    return snapshots.select("hour_start", F.to_json("rates").alias("value"))


def hourly_ohlc(lake: DataFrame) -> DataFrame:
    """Open, high, low and close per currency and local directory hour.

    ``open_rate``/``close_rate`` are the rate texts of the earliest and the
    latest tick filed under the hour (ties on the instant: least and greatest
    text); ``high_rate``/``low_rate`` are the greatest and least float rates
    and ``ticks`` counts the rows. Rows without an instant count toward the
    high, low and ticks but cannot open or close an hour. Every aggregate is
    partial on the map side, so a hot currency costs one buffer per task.
    """
    timed = F.when(F.col("ts").isNotNull(), F.struct(F.col("ts"), F.col("rate")))
    typed = lake.select(*HOUR_KEYS, "currency", timed.alias("_tick"), float_rate(F.col("rate")).alias("_rate"))
    bars = typed.groupBy(*HOUR_KEYS, "currency").agg(
        F.min("_tick").alias("first"),
        F.max("_tick").alias("last"),
        F.max("_rate").alias("high_rate"),
        F.min("_rate").alias("low_rate"),
        F.count(F.lit(1)).alias("ticks"),
    )
    return bars.select(
        dir_hour().alias("hour_start"),
        "currency",
        F.col("first.ts").alias("open_ts"),
        F.col("first.rate").alias("open_rate"),
        "high_rate",
        "low_rate",
        F.col("last.ts").alias("close_ts"),
        F.col("last.rate").alias("close_rate"),
        "ticks",
    )


def daily_stats(lake: DataFrame) -> DataFrame:
    """Rate statistics per currency and local directory day, with the tick counts behind them.

    ``rated`` counts the ticks with a float rate, so daily means can be
    combined exactly with other days (sum = average_rate * rated).
    """
    typed = lake.select("year", "month", "day", "currency", float_rate(F.col("rate")).alias("_rate"))
    days = typed.groupBy("year", "month", "day", "currency").agg(
        *rate_aggregates(F.col("_rate")),
        F.count("_rate").alias("rated"),
        F.count(F.lit(1)).alias("ticks"),
    )
    return days.select(
        F.make_date("year", "month", "day").alias("day"),
        "currency",
        "average_rate",
        "min_rate",
        "max_rate",
        "rated",
        "ticks",
    )
