"""Reports over the hourly tick lake (table ``lake_ticks`` of a folder of tables).

Each function takes ``(spark, folder)`` and returns a DataFrame; the
``*_SQL`` constant beside it states the same result in DuckDB SQL over views
named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratestream import DEFAULT_TZ
from ratestream.operators import conform, coverage, ledger, reconcile, stats, ticks
from ratestream.plans import defaults
from ratestream.plans.oracle import DIR_HOUR, FLOAT_RATE, LOCAL_TEMPLATE
from ratestream.session import run_folder
from ratestream.sinks.lake import write_lake as append_to_lake
from ratestream.sources.lake import JSON_OPTIONS, preview_file, read_lake
from ratestream.sources.tables import read_table


def _lake(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lake_ticks")


def hourly_rate_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Average, minimum and maximum float rate per currency for every local lake hour."""
    return stats.hourly_stats(_lake(spark, folder))


HOURLY_RATE_STATS_SQL = f"""
SELECT {DIR_HOUR} AS hour_start, currency,
       avg(r) AS average_rate, min(r) AS min_rate, max(r) AS max_rate
FROM (SELECT *, {FLOAT_RATE} AS r FROM lake_ticks)
GROUP BY ALL
"""


def rate_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Average, minimum and maximum float rate per currency over the whole lake."""
    return stats.rate_stats(_lake(spark, folder))


RATE_STATS_SQL = f"""
SELECT currency, avg(r) AS average_rate, min(r) AS min_rate, max(r) AS max_rate
FROM (SELECT currency, {FLOAT_RATE} AS r FROM lake_ticks)
GROUP BY currency
"""


def hourly_close_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Closing rate per currency and local lake hour: the rate of the latest tick filed there."""
    return stats.close_rates(_lake(spark, folder))


HOURLY_CLOSE_RATES_SQL = f"""
SELECT {DIR_HOUR} AS hour_start, currency, max(ts) AS close_ts,
       arg_max_null(rate, (epoch_us(ts), rate IS NOT NULL, rate)) AS close_rate
FROM lake_ticks WHERE ts IS NOT NULL
GROUP BY ALL
"""


def hourly_ohlc(spark: SparkSession, folder: str) -> DataFrame:
    """Open, high, low and close rate per currency and local lake hour, with the tick count."""
    return stats.hourly_ohlc(_lake(spark, folder))


HOURLY_OHLC_SQL = f"""
SELECT {DIR_HOUR} AS hour_start, currency,
       min(ts) AS open_ts, arg_min_null(rate, (epoch_us(ts), rate IS NOT NULL, rate)) FILTER (WHERE ts IS NOT NULL) AS open_rate,
       max(r) AS high_rate, min(r) AS low_rate,
       max(ts) AS close_ts, arg_max_null(rate, (epoch_us(ts), rate IS NOT NULL, rate)) FILTER (WHERE ts IS NOT NULL) AS close_rate,
       count(*) AS ticks
FROM (SELECT *, {FLOAT_RATE} AS r FROM lake_ticks)
GROUP BY ALL
"""


def daily_rate_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Average, minimum and maximum float rate per currency and local lake day, with tick counts."""
    return stats.daily_stats(_lake(spark, folder))


DAILY_RATE_STATS_SQL = f"""
SELECT make_date(year, month, day) AS day, currency, avg(r) AS average_rate, min(r) AS min_rate, max(r) AS max_rate,
       count(r) AS rated, count(*) AS ticks
FROM (SELECT *, {FLOAT_RATE} AS r FROM lake_ticks)
GROUP BY ALL
"""


def typed_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Each lake tick with its rate text and its 32-bit float rate (junk as null)."""
    return ticks.typed_ticks(_lake(spark, folder))


TYPED_TICKS_SQL = f"SELECT currency, rate AS rate_text, {FLOAT_RATE} AS rate, ts FROM lake_ticks"


def unparseable_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rate texts of the lake that give no float rate, with their counts."""
    return ticks.unparseable_rates(_lake(spark, folder))


UNPARSEABLE_RATES_SQL = f"""
SELECT rate, count(*) AS rows FROM lake_ticks WHERE {FLOAT_RATE} IS NULL GROUP BY rate
"""


def late_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Lake ticks filed under a local hour other than their own, and by how many hours."""
    return ticks.late_ticks(_lake(spark, folder), DEFAULT_TZ)


LATE_TICKS_SQL = f"""
SELECT currency, rate, ts, hour_start, CAST(date_diff('hour', own, hour_start) AS INTEGER) AS hours_off
FROM (SELECT currency, rate, ts, {DIR_HOUR} AS hour_start,
             date_trunc('hour', {LOCAL_TEMPLATE.format(c="ts")}) AS own
      FROM lake_ticks WHERE ts IS NOT NULL)
WHERE own <> hour_start
"""


def distinct_lake_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lake rows with the number of copies of each (at-least-once repeats collapsed)."""
    return ticks.distinct_ticks(_lake(spark, folder))


DISTINCT_LAKE_TICKS_SQL = """
SELECT currency, rate, ts, year, month, day, hour, count(*) AS copies FROM lake_ticks GROUP BY ALL
"""


def currency_hour_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per currency, its span of local hours, the hours with data and the hours missing inside."""
    return coverage.currency_hour_gaps(_lake(spark, folder))


CURRENCY_HOUR_GAPS_SQL = f"""
SELECT currency, min(h) AS first_hour, max(h) AS last_hour, count(DISTINCT h) AS hours_with_data,
       date_diff('hour', min(h), max(h)) + 1 - count(DISTINCT h) AS hours_missing
FROM (SELECT currency, {DIR_HOUR} AS h FROM lake_ticks WHERE currency IS NOT NULL)
GROUP BY currency
"""


def empty_lake_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Local hours inside the lake's span that hold no tick at all (an outage report)."""
    return coverage.empty_lake_hours(_lake(spark, folder))


EMPTY_LAKE_HOURS_SQL = f"""
WITH present AS (SELECT DISTINCT {DIR_HOUR} AS h FROM lake_ticks),
span AS (SELECT unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS hour_start FROM present)
SELECT hour_start FROM span WHERE hour_start NOT IN (SELECT h FROM present)
"""


def hour_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct tick instant with its local time, calendar parts and unpadded hour path."""
    return ticks.local_hours(_lake(spark, folder), DEFAULT_TZ)


HOUR_KEYS_SQL = f"""
SELECT ts, l AS local, CAST(year(l) AS INTEGER) AS year, CAST(month(l) AS INTEGER) AS month,
       CAST(day(l) AS INTEGER) AS day, CAST(hour(l) AS INTEGER) AS hour,
       concat_ws('/', year(l), month(l), day(l), hour(l)) AS path
FROM (SELECT DISTINCT ts, {LOCAL_TEMPLATE.format(c="ts")} AS l FROM lake_ticks WHERE ts IS NOT NULL)
"""


def local_hour_label(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct tick instant with its local hour and the ledger's label of it."""
    return ticks.local_hour_labels(_lake(spark, folder), DEFAULT_TZ)


LOCAL_HOUR_LABEL_SQL = f"""
SELECT ts, h AS hour_start, strftime(h, '%Y-%m-%d %H:00:00') AS label
FROM (SELECT DISTINCT ts, date_trunc('hour', {LOCAL_TEMPLATE.format(c="ts")}) AS h FROM lake_ticks WHERE ts IS NOT NULL)
"""


def initial_mark(spark: SparkSession, folder: str) -> DataFrame:
    """The earliest local directory hour of the lake: the first mark of an empty ledger."""
    return ledger.initial_mark(_lake(spark, folder))


INITIAL_MARK_SQL = f"SELECT min({DIR_HOUR}) AS first_hour FROM lake_ticks"


def conform_raw_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Lake ticks checked against the raw table's column rules, each marked accepted or not."""
    return conform.conform_raw(_lake(spark, folder))


def conform_hour_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly statistics checked against the statistics table's column rules."""
    return conform.conform_stats(stats.hourly_stats(_lake(spark, folder)), DEFAULT_TZ)


def stats_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Every disagreement between stored hourly statistics and statistics recomputed from the lake."""
    stored = read_table(spark, folder, "stored_hour_stats")
    return reconcile.reconcile(stored, stats.hourly_stats(_lake(spark, folder)))


STATS_RECONCILIATION_SQL = f"""
WITH lake AS ({HOURLY_RATE_STATS_SQL}),
stored AS (SELECT * FROM stored_hour_stats WHERE hour_start IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY hour_start, currency ORDER BY id) = 1),
j AS (SELECT coalesce(s.hour_start, l.hour_start) AS hour_start, coalesce(s.currency, l.currency) AS currency,
             s.hour_start IS NOT NULL AS has_s, l.hour_start IS NOT NULL AS has_l,
             s.average_rate AS sa, l.average_rate AS la, s.min_rate AS smin, l.min_rate AS lmin,
             s.max_rate AS smax, l.max_rate AS lmax
      FROM stored s FULL OUTER JOIN lake l ON s.hour_start = l.hour_start AND s.currency = l.currency),
c AS (SELECT *,
        sa IS NOT DISTINCT FROM la OR (isfinite(sa) AND isfinite(la) AND abs(sa - la) <= 1e-6 * greatest(abs(sa), abs(la))) AS ea,
        smin IS NOT DISTINCT FROM lmin OR (isfinite(smin) AND isfinite(lmin)
          AND abs(smin::DOUBLE - lmin::DOUBLE) <= 1e-6 * greatest(abs(smin::DOUBLE), abs(lmin::DOUBLE))) AS emin,
        smax IS NOT DISTINCT FROM lmax OR (isfinite(smax) AND isfinite(lmax)
          AND abs(smax::DOUBLE - lmax::DOUBLE) <= 1e-6 * greatest(abs(smax::DOUBLE), abs(lmax::DOUBLE))) AS emax
      FROM j)
SELECT hour_start, currency,
       CASE WHEN NOT has_l THEN 'only_stored' WHEN NOT has_s THEN 'only_lake' ELSE 'differs' END AS status,
       sa AS stored_average, la AS lake_average, smin AS stored_min, lmin AS lake_min, smax AS stored_max, lmax AS lake_max
FROM c WHERE NOT has_l OR NOT has_s OR NOT (coalesce(ea, false) AND coalesce(emin, false) AND coalesce(emax, false))
"""


def lake_file_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first rows of one columnar lake file, for inspection."""
    return preview_file(spark, f"{folder.rstrip('/')}/lake_ticks.parquet", defaults.PREVIEW_ROWS)


def write_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Append the lake's ticks to a new lake filed by the local hour of their own time; read it back."""
    root = run_folder(spark, "lake")
    append_to_lake(_lake(spark, folder), root, DEFAULT_TZ, time_col="ts")
    return read_lake(spark, root)


WRITE_LAKE_SQL = f"""
SELECT currency, rate, ts, CAST(year(l) AS INTEGER) AS year, CAST(month(l) AS INTEGER) AS month,
       CAST(day(l) AS INTEGER) AS day, CAST(hour(l) AS INTEGER) AS hour
FROM (SELECT currency, rate, ts, {LOCAL_TEMPLATE.format(c="ts")} AS l FROM lake_ticks WHERE ts IS NOT NULL)
"""


def lake_to_raw_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load lake ticks into a raw rates table under its column rules; rejects go to quarantine.

    Returns the rows the table received.
    """
    from ratestream.schemas import RAW_TABLE, RAW_TICK
    from ratestream.sinks.tables import FolderTable

    base = run_folder(spark, "raw")
    accepted, rejected = conform.split_raw(_lake(spark, folder))
    table = FolderTable(spark, f"{base}/raw_ticks", RAW_TABLE, id_column="id")
    table.append(accepted)
    rejected.write.mode("append").options(**JSON_OPTIONS).json(f"{base}/quarantine")
    return table.read().select(*RAW_TICK.names)

