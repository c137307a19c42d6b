"""Reports of the roll-up's progress: the ledger (``progress_log``), the lake and the stored statistics.

The clock of a run is ``now`` (local wall clock); the closed hours end at
``now`` truncated to the hour. The mark is the ledger's greatest value
truncated to its hour, else ``start``, else the lake's earliest hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratestream.operators import ledger
from ratestream.operators.ledger import truncate_hour
from ratestream.plans import defaults
from ratestream.plans.oracle import DIR_HOUR, FLOAT_RATE, LEDGER_MARK, REPORT_END, ROLLUP_MARK
from ratestream.plans.rollup import incremental_rollup as rollup_view
from ratestream.sources.tables import read_table


def _inputs(spark: SparkSession, folder: str):
    return read_table(spark, folder, "progress_log"), read_table(spark, folder, "lake_ticks")


def ledger_mark(spark: SparkSession, folder: str) -> DataFrame:
    """The roll-up's high-water mark: the greatest ledger value truncated to its hour."""
    return ledger.ledger_mark(read_table(spark, folder, "progress_log"))


LEDGER_MARK_SQL = f"SELECT {LEDGER_MARK} AS mark"


def pending_hours(spark: SparkSession, folder: str, now: str = defaults.REPORT_NOW, start=None) -> DataFrame:
    """Local hours the next roll-up run must process, from the mark to the last closed hour."""
    log, lake = _inputs(spark, folder)
    return ledger.pending_hours(spark, ledger.resolve_mark(log, lake, start), truncate_hour(now))


PENDING_HOURS_SQL = f"""
SELECT unnest(generate_series({ROLLUP_MARK}, {REPORT_END} - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hour_start
"""


def closed_hours(spark: SparkSession, folder: str, now: str = defaults.REPORT_NOW, start=None) -> DataFrame:
    """Lake ticks filed under closed local hours at or after the mark."""
    log, lake = _inputs(spark, folder)
    return ledger.closed_hours(lake, ledger.resolve_mark(log, lake, start), truncate_hour(now))


CLOSED_HOURS_SQL = f"""
SELECT currency, rate, ts, {DIR_HOUR} AS hour_start FROM lake_ticks
WHERE {DIR_HOUR} >= {ROLLUP_MARK} AND {DIR_HOUR} < {REPORT_END}
"""


def hour_coverage(spark: SparkSession, folder: str, now: str = defaults.REPORT_NOW, start=None) -> DataFrame:
    """Each pending local hour with whether the lake holds data for it."""
    log, lake = _inputs(spark, folder)
    return ledger.hour_coverage(spark, lake, ledger.resolve_mark(log, lake, start), truncate_hour(now))


HOUR_COVERAGE_SQL = f"""
WITH pending AS ({PENDING_HOURS_SQL}),
present AS (SELECT DISTINCT {DIR_HOUR} AS h FROM lake_ticks)
SELECT hour_start, hour_start IN (SELECT h FROM present) AS has_data FROM pending
"""


def advance_ledger(spark: SparkSession, folder: str, now: str = defaults.REPORT_NOW, start=None) -> DataFrame:
    """Ledger values a roll-up run appends: the hour after each processed hour that had data."""
    log, lake = _inputs(spark, folder)
    return ledger.advance_marks(lake, ledger.resolve_mark(log, lake, start), truncate_hour(now))


ADVANCE_LEDGER_SQL = f"""
SELECT DISTINCT {DIR_HOUR} + INTERVAL 1 HOUR AS insert_timestamp FROM lake_ticks
WHERE {DIR_HOUR} >= {ROLLUP_MARK} AND {DIR_HOUR} < {REPORT_END}
"""


def incremental_rollup(spark: SparkSession, folder: str, now: str = defaults.REPORT_NOW, start=None) -> DataFrame:
    """Hourly statistics of every closed local hour from the mark up to now, writing nothing."""
    log, lake = _inputs(spark, folder)
    return rollup_view(lake, log, now, start)


INCREMENTAL_ROLLUP_SQL = f"""
SELECT {DIR_HOUR} AS hour_start, currency, avg(r) AS average_rate, min(r) AS min_rate, max(r) AS max_rate
FROM (SELECT *, {FLOAT_RATE} AS r FROM lake_ticks)
WHERE {DIR_HOUR} >= {ROLLUP_MARK} AND {DIR_HOUR} < {REPORT_END}
GROUP BY ALL
"""


def skipped_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Lake hours before the mark that hold data but were never recorded as processed."""
    log, lake = _inputs(spark, folder)
    return ledger.skipped_hours(lake, log)


SKIPPED_HOURS_SQL = f"""
SELECT {DIR_HOUR} AS hour_start, count(*) AS rows FROM lake_ticks
WHERE {DIR_HOUR} < {LEDGER_MARK}
  AND {DIR_HOUR} + INTERVAL 1 HOUR NOT IN
      (SELECT date_trunc('hour', insert_timestamp) FROM progress_log WHERE insert_timestamp IS NOT NULL)
GROUP BY 1
"""


def unrecorded_stored_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Stored statistics hours whose ledger value was never written: a half-finished run."""
    return ledger.unrecorded_stored_hours(read_table(spark, folder, "stored_hour_stats"), read_table(spark, folder, "progress_log"))


UNRECORDED_STORED_HOURS_SQL = """
SELECT hour_start, count(*) AS rows FROM stored_hour_stats
WHERE hour_start IS NOT NULL
  AND hour_start + INTERVAL 1 HOUR NOT IN
      (SELECT date_trunc('hour', insert_timestamp) FROM progress_log WHERE insert_timestamp IS NOT NULL)
GROUP BY 1
"""
