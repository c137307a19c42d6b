"""Market reports over the tick lake, the snapshot topic and the feed's responses.

Each function takes ``(spark, folder)`` and returns a DataFrame; the
``*_SQL`` constant beside it states the same result in DuckDB SQL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ratestream.operators import market
from ratestream.operators.coverage import delivery_audit
from ratestream.operators.forecast import forecasts
from ratestream.plans.defaults import REPORT_NOW
from ratestream.plans.oracle import DIR_HOUR, FLOAT_RATE
from ratestream.session import run_folder
from ratestream.sources.tables import read_table


def hourly_rate_series(spark: SparkSession, folder: str) -> DataFrame:
    """An unbroken hourly rate series per currency, for charts and models."""
    return market.hourly_series(read_table(spark, folder, "lake_ticks"))


HOURLY_RATE_SERIES_SQL = f"""
WITH known AS (
    SELECT currency, {DIR_HOUR} AS h, avg({FLOAT_RATE}) AS average_rate
    FROM lake_ticks WHERE currency IS NOT NULL GROUP BY ALL HAVING count({FLOAT_RATE}) > 0),
hours AS (
    SELECT currency, unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS hour_start FROM known GROUP BY currency)
SELECT hours.currency, hour_start, average_rate, date_diff('hour', h, hour_start) AS carried_hours
FROM hours ASOF JOIN known ON hours.currency = known.currency AND hour_start >= h
"""


def daily_top_movers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten currencies of each day whose rate moved most against the day before."""
    return market.top_movers(read_table(spark, folder, "lake_ticks"))


DAILY_TOP_MOVERS_SQL = f"""
WITH levels AS (
    SELECT make_date(year, month, day) AS d, currency, median(r::DOUBLE) AS level
    FROM (SELECT *, {FLOAT_RATE} AS r FROM lake_ticks)
    WHERE currency IS NOT NULL AND isfinite(r) AND r > 0 GROUP BY ALL HAVING count(*) >= 5),
changes AS (
    SELECT a.d, a.currency, a.level, a.level / b.level - 1 AS change
    FROM levels a JOIN levels b ON a.currency = b.currency AND a.d = b.d + 1)
SELECT d AS day, (row_number() OVER (PARTITION BY d ORDER BY abs(change) DESC, currency))::INT AS place, currency, level, change
FROM changes QUALIFY place <= 10
"""


def suspect_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Lake ticks far from their currency's usual level that day, which spoil an hour's statistics."""
    return market.suspect_ticks(read_table(spark, folder, "lake_ticks"))


SUSPECT_TICKS_SQL = f"""
WITH rated AS (SELECT *, ({FLOAT_RATE})::DOUBLE AS r FROM lake_ticks),
medians AS (
    SELECT year, month, day, currency, median(r) FILTER (isfinite(r)) AS day_median FROM rated GROUP BY ALL)
SELECT t.currency, t.rate, t.ts, make_timestamp(t.year, t.month, t.day, t.hour, 0, 0) AS hour_start, day_median
FROM rated t JOIN medians m
ON t.year = m.year AND t.month = m.month AND t.day = m.day AND t.currency IS NOT DISTINCT FROM m.currency
WHERE r IS NOT NULL AND (NOT isfinite(r) OR r > 2 * day_median OR r < day_median / 2)
"""


LEVELS = f"""
levels AS (
    SELECT currency, {DIR_HOUR} AS h, median(r::DOUBLE) AS level FROM (SELECT *, {FLOAT_RATE} AS r FROM lake_ticks)
    WHERE currency IS NOT NULL AND isfinite(r) AND r > 0 GROUP BY ALL)"""


def currency_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Which currencies move together: the correlation of hourly rate changes for every pair."""
    return market.correlations(read_table(spark, folder, "lake_ticks"))


CURRENCY_CORRELATIONS_SQL = f"""
WITH {LEVELS},
changes AS (
    SELECT a.currency, a.h, ln(a.level / b.level) AS change
    FROM levels a JOIN levels b ON a.currency = b.currency AND a.h = b.h + INTERVAL 1 HOUR)
SELECT a.currency AS currency_a, b.currency AS currency_b, count(*) AS hours, corr(a.change, b.change) AS correlation
FROM changes a JOIN changes b ON a.h = b.h AND a.currency < b.currency
GROUP BY ALL HAVING count(*) >= 24 AND max(abs(a.change)) > 0 AND max(abs(b.change)) > 0
"""


def worst_falls(spark: SparkSession, folder: str) -> DataFrame:
    """Each currency's worst fall against the dollar: the peak, the low after it, and when it recovered."""
    return market.worst_falls(read_table(spark, folder, "lake_ticks"))


WORST_FALLS_SQL = f"""
WITH {LEVELS},
falls AS (
    SELECT a.currency, a.h AS peak_hour, b.h AS low_hour, a.level AS peak, 1 - a.level / b.level AS fall
    FROM levels a JOIN levels b ON a.currency = b.currency AND a.h < b.h AND a.level < b.level
    QUALIFY row_number() OVER (PARTITION BY a.currency ORDER BY fall DESC, b.h, a.h) = 1)
SELECT currency, peak_hour, low_hour, fall,
       (SELECT min(h) FROM levels l WHERE l.currency = f.currency AND h > low_hour AND level <= peak) AS recovered_hour
FROM falls f
"""


def rate_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Each currency's usual range of rates per day, week and month.

    One summary per currency and hour is stored; the periods are made from these, without reading ticks again.
    """
    path = run_folder(spark, "hourly-summaries")
    market.hourly_summaries(read_table(spark, folder, "lake_ticks")).write.parquet(path)
    return market.period_percentiles(spark.read.parquet(path))


def rebase_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Every snapshot's dollar rates restated against the shekel."""
    return market.rebased_snapshots(read_table(spark, folder, "rate_messages"))


def feed_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Every outage of the rates feed: its start, its end and the number of failed polls."""
    return market.feed_outages(read_table(spark, folder, "feed_polls"))


FEED_OUTAGES_SQL = """
WITH marked AS (
    SELECT poll_id, requested_at,
           coalesce(status = 200 AND json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AS works
    FROM feed_polls),
numbered AS (
    SELECT *, count(*) FILTER (works) OVER (ORDER BY requested_at, poll_id) AS run,
           lead(requested_at) OVER (ORDER BY requested_at, poll_id) AS next_at
    FROM marked)
SELECT arg_min(poll_id, (requested_at, poll_id)) AS first_poll_id, min(requested_at) AS started_at,
       arg_max(next_at, (requested_at, poll_id)) AS back_at, count(*) AS failed_polls
FROM numbered WHERE NOT works GROUP BY run
"""


def hour_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """For every hour, the first stage between the feed and the ledger at which its data went missing."""
    names = ("feed_polls", "rate_messages", "lake_ticks", "stored_hour_stats", "progress_log")
    return delivery_audit(*(read_table(spark, folder, name) for name in names))


HOUR_DELIVERY_AUDIT_SQL = f"""
WITH polled AS (
    SELECT date_trunc('hour', timezone('Asia/Jerusalem', requested_at)) AS h,
           coalesce(status = 200 AND json_type(body) = 'OBJECT' AND json_type(body, '$.data.rates') = 'OBJECT'
                    AND len(json_keys(body, '$.data.rates')) > 0, false) AS good
    FROM (SELECT requested_at, status, CASE WHEN json_valid(body) THEN body END AS body FROM feed_polls)),
sent AS (
    SELECT date_trunc('hour', timezone('Asia/Jerusalem', "timestamp")) AS h
    FROM (SELECT "timestamp", CASE WHEN json_valid(decode(value)) THEN decode(value) END AS v FROM rate_messages)
    WHERE json_type(v) = 'OBJECT' AND len(json_keys(v)) > 0),
hours AS (SELECT unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS hour_start FROM polled),
counted AS (
    SELECT hour_start, coalesce(p.n, 0)::BIGINT AS polls, coalesce(s.n, 0) AS snapshots, coalesce(l.n, 0) AS lake_rows, coalesce(t.n, 0) AS stored_rows,
           hour_start IN (SELECT date_trunc('hour', insert_timestamp) - INTERVAL 1 HOUR FROM progress_log WHERE insert_timestamp IS NOT NULL) AS recorded
    FROM hours
    LEFT JOIN (SELECT h, count(*) FILTER (good) AS n FROM polled GROUP BY h) p ON p.h = hour_start
    LEFT JOIN (SELECT h, count(*) AS n FROM sent GROUP BY h) s ON s.h = hour_start
    LEFT JOIN (SELECT {DIR_HOUR} AS h, count(*) AS n FROM lake_ticks GROUP BY 1) l ON l.h = hour_start
    LEFT JOIN (SELECT hour_start AS h, count(*) AS n FROM stored_hour_stats GROUP BY 1) t ON t.h = hour_start)
SELECT *, CASE WHEN polls = 0 THEN 'feed' WHEN snapshots = 0 THEN 'topic' WHEN lake_rows = 0 THEN 'lake'
               WHEN stored_rows = 0 THEN 'statistics' WHEN NOT recorded THEN 'ledger' END AS missing_at
FROM counted
"""


def rate_forecasts(spark: SparkSession, folder: str, now: str = REPORT_NOW) -> DataFrame:
    """Every currency's rate in the next 24 hours with an 80 percent range, and the same forecasts of the week before."""
    return forecasts(read_table(spark, folder, "lake_ticks"), dt.datetime.fromisoformat(now))
