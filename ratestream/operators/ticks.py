"""Turning payloads and lines into ticks, and looking at ticks one by one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratestream import DEFAULT_TZ
from ratestream.functions.clock import dir_hour, floor_hour, hour_keys, hour_label, hour_path, hours_between, local_ntz
from ratestream.functions.lines import clean_line, line_fields, tick_time
from ratestream.functions.payloads import extract_rates, extract_spot, parse_snapshot
from ratestream.functions.rates import float_rate
from ratestream.schemas import HOUR_KEYS


def explode_rates(df: DataFrame, rates: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """One ``(currency, rate)`` row per map entry; a null or empty map gives no row."""
    return df.select(*keep, F.explode(rates).alias("currency", "rate"))


def snapshot_ticks(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Topic snapshot records exploded into one row per code and rate text.

    A code repeated in one object gives one row per occurrence; records that
    are null, not JSON, arrays or ``{}`` give none.
    """
    return explode_rates(records, parse_snapshot(F.col("value")), keep)


def stamp_ingest_time(ticks: DataFrame, now: Column | None = None, tz: str = DEFAULT_TZ) -> DataFrame:
    """Ticks stamped with one ingest instant and filed under its local hour.

    Without ``now`` the instant is the query's (or the micro-batch's)
    processing time, one value for all rows.
    """
    stamp = now if now is not None else F.current_timestamp()
    return ticks.select("currency", "rate", stamp.alias("ts")).select(
        "currency", "rate", "ts", *hour_keys(local_ntz(F.col("ts"), tz))
    )


def feed_ticks(polls: DataFrame) -> DataFrame:
    """One tick per ``data.rates`` entry of each feed response, stamped with the poll time."""
    rated = polls.select("poll_id", "requested_at", extract_rates(F.col("body")).alias("rates"))
    return rated.select(
        "poll_id", F.explode("rates").alias("currency", "rate"), F.col("requested_at").alias("ts")
    )


def spot_ticks(polls: DataFrame) -> DataFrame:
    """One tick per spot quote response (``data.base``, ``data.amount``), stamped with the poll time."""
    spots = polls.select("poll_id", "requested_at", extract_spot(F.col("body")).alias("spot"))
    return spots.where(F.col("spot.currency").isNotNull() & F.col("spot.rate").isNotNull()).select(
        "poll_id", F.col("spot.currency").alias("currency"), F.col("spot.rate").alias("rate"), F.col("requested_at").alias("ts")
    )


def split_tick_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Lines with their parsed fields: ``currency``, ``rate``, ``ts`` and ``is_tick``.

    A line is a tick when it splits on commas into exactly three fields and
    the third is a time (see :func:`ratestream.functions.tick_time`). The
    first two fields are kept exactly as written.
    """
    fields = line_fields(clean_line(F.col(value_col)))
    parsed = lines.withColumn("_fields", fields)
    ts = F.when(F.size("_fields") == 3, tick_time(F.col("_fields")[2]))
    parsed = parsed.withColumn("_ts", ts)
    return parsed.select(
        *lines.columns,
        F.when(F.col("_ts").isNotNull(), F.col("_fields")[0]).alias("currency"),
        F.when(F.col("_ts").isNotNull(), F.col("_fields")[1]).alias("rate"),
        F.col("_ts").alias("ts"),
        F.col("_ts").isNotNull().alias("is_tick"),
    )


def parse_tick_lines(lines: DataFrame, value_col: str = "value") -> tuple[DataFrame, DataFrame]:
    """Dropped lines split into (ticks, rejects); every line lands in exactly one of them.

    Ticks keep the input's other columns and add ``currency, rate, ts``;
    rejects are the input rows unchanged.
    """
    parsed = split_tick_lines(lines, value_col)
    others = [c for c in lines.columns if c != value_col]
    ticks = parsed.where("is_tick").select(*others, "currency", "rate", "ts")
    rejects = parsed.where("NOT is_tick").select(*lines.columns)
    return ticks, rejects


def typed_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks with the rate text kept as ``rate_text`` and its float as ``rate``."""
    return ticks.select(
        "currency", F.col("rate").alias("rate_text"), float_rate(F.col("rate")).alias("rate"), "ts"
    )


def unparseable_rates(ticks: DataFrame) -> DataFrame:
    """Distinct rate texts (null included) that give no float rate, with their row counts."""
    junk = ticks.where(float_rate(F.col("rate")).isNull())
    return junk.groupBy("rate").agg(F.count(F.lit(1)).alias("rows"))


def local_hours(ticks: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Each distinct instant with its local time, calendar parts and hour path."""
    instants = ticks.select("ts").where(F.col("ts").isNotNull()).distinct()
    local = local_ntz(F.col("ts"), tz)
    return instants.select("ts", local.alias("local"), *hour_keys(local), hour_path(local).alias("path"))


def local_hour_labels(ticks: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Each distinct instant with its local hour and the ledger's label of that hour."""
    instants = ticks.select("ts").where(F.col("ts").isNotNull()).distinct()
    hour_start = floor_hour(local_ntz(F.col("ts"), tz))
    return instants.select("ts", hour_start.alias("hour_start")).withColumn("label", hour_label(F.col("hour_start")))


def late_ticks(lake: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Ticks filed under a local hour other than their own, with the hours between.

    ``hours_off`` counts wall-clock hours from the tick's own local hour to
    the directory hour: positive for late arrivals, negative for ticks ahead.
    """
    own = floor_hour(local_ntz(F.col("ts"), tz))
    filed = lake.where(F.col("ts").isNotNull()).select(
        "currency", "rate", "ts", dir_hour().alias("hour_start"), own.alias("_own")
    )
    off = hours_between(F.col("_own"), F.col("hour_start")).cast("int")
    return filed.where(F.col("_own") != F.col("hour_start")).select(
        "currency", "rate", "ts", "hour_start", off.alias("hours_off")
    )


def distinct_ticks(lake: DataFrame) -> DataFrame:
    """Distinct lake rows (nulls equal, text exact) with the number of copies of each."""
    cols = ["currency", "rate", "ts", *HOUR_KEYS]
    return lake.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
