"""Outage and gap reports over the lake's local hours."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratestream import DEFAULT_TZ
from ratestream.functions.clock import dir_hour, floor_hour, hours_between, local_ntz
from ratestream.functions.payloads import extract_rates, parse_snapshot
from ratestream.operators.ledger import pending_hours
from ratestream.schemas import HOUR_KEYS


def empty_lake_hours(lake: DataFrame) -> DataFrame:
    """Wall-clock hours between the lake's first and last hour with no row filed under them.

    The hours present are found by a distinct on the hour keys (partial on the
    map side); the span is generated from a range on the driver-known bounds,
    so its size is the number of hours in the span, not the number of rows.
    """
    present = lake.select(*HOUR_KEYS).distinct().select(dir_hour().alias("hour_start"))
    present = present.checkpoint(eager=True) if _checkpointable(lake) else present.cache()
    bounds = present.agg(F.min("hour_start").alias("first"), F.max("hour_start").alias("last")).first()
    spark = lake.sparkSession
    if bounds["first"] is None:
        return spark.createDataFrame([], "hour_start timestamp_ntz")
    span = pending_hours(spark, bounds["first"], bounds["last"] + dt.timedelta(hours=1))
    return span.join(present, "hour_start", "left_anti")


def _checkpointable(df: DataFrame) -> bool:
    return bool(df.sparkSession.sparkContext.getCheckpointDir())


def currency_hour_gaps(lake: DataFrame) -> DataFrame:
    """Per currency: first and last local hour with data, hours with data, and hours missing between.

    ``hours_missing`` is the wall-clock span in hours minus the hours with
    data, so no calendar of hours is materialised. Rows are first reduced to
    distinct (currency, hour) pairs, which bounds the hot currency.
    """
    pairs = lake.where(F.col("currency").isNotNull()).select("currency", *HOUR_KEYS).distinct()
    hours = pairs.select("currency", dir_hour().alias("h"))
    per = hours.groupBy("currency").agg(
        F.min("h").alias("first_hour"),
        F.max("h").alias("last_hour"),
        F.count(F.lit(1)).alias("hours_with_data"),
    )
    span = hours_between(F.col("first_hour"), F.col("last_hour")) + F.lit(1)
    return per.select(
        "currency",
        "first_hour",
        "last_hour",
        "hours_with_data",
        (span - F.col("hours_with_data")).cast("bigint").alias("hours_missing"),
    )


def delivery_audit(polls: DataFrame, records: DataFrame, lake: DataFrame, stored: DataFrame, ledger: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Every local hour from the first to the last poll, with what each stage from the feed to the ledger holds of it.

    ``missing_at`` names the first stage without data. Each stage is counted by
    hour before the counts meet, so the join has one row per hour and stage.
    """
    local = lambda c: floor_hour(local_ntz(F.col(c), tz)).alias("hour_start")
    count = lambda rows, name, good=F.lit(True): rows.groupBy("hour_start").agg(F.count_if(good).alias(name))
    usable = F.coalesce((F.col("status") == 200) & (F.size(extract_rates(F.col("body"))) > 0), F.lit(False))
    snapshot = F.coalesce(F.size(parse_snapshot(F.col("value"))) > 0, F.lit(False))
    polled = count(polls.select(local("requested_at"), usable.alias("good")), "polls", F.col("good"))
    ends = polled.agg(F.min("hour_start").alias("first"), F.max("hour_start").alias("last"))
    hours = ends.where("first is not null").select(F.explode(F.sequence("first", "last", F.expr("interval 1 hour"))).alias("hour_start"))
    recorded = ledger.select(F.timestamp_add("HOUR", F.lit(-1), floor_hour(F.col("insert_timestamp"))).alias("hour_start"))
    stages = [
        polled,
        count(records.select(local("timestamp"), snapshot.alias("good")), "snapshots", F.col("good")),
        count(lake.select(dir_hour().alias("hour_start")), "lake_rows"),
        count(stored, "stored_rows"),
        count(recorded, "marks"),
    ]
    for stage in stages:
        hours = hours.join(stage, "hour_start", "left")
    hours = hours.na.fill(0).withColumn("recorded", F.col("marks") > 0)
    names = {"polls": "feed", "snapshots": "topic", "lake_rows": "lake", "stored_rows": "statistics", "marks": "ledger"}
    missing = F.coalesce(*(F.when(F.col(column) == 0, name) for column, name in names.items()))
    return hours.select("hour_start", "polls", "snapshots", "lake_rows", "stored_rows", "recorded", missing.alias("missing_at"))
