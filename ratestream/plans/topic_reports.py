"""Reports over the snapshot topic's history (table ``rate_messages``, the topic archive)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratestream import DEFAULT_TZ
from ratestream.functions.clock import instant
from ratestream.operators import messages, stats, ticks
from ratestream.plans import defaults
from ratestream.plans.oracle import FLOAT_RATE
from ratestream.session import run_folder
from ratestream.sinks.lake import write_lake
from ratestream.sources.lake import read_lake
from ratestream.sources.topic import read_topic_archive


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_topic_archive(spark, f"{folder.rstrip('/')}/rate_messages.parquet")


def topic_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the snapshot topic from its earliest offset, with the topic's own schema."""
    return _records(spark, folder)


TOPIC_RECORDS_SQL = "SELECT * FROM rate_messages"


def parse_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's payload parsed into a map of currency code to rate text."""
    return messages.parsed_snapshots(_records(spark, folder))


def snapshot_to_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Topic snapshot records exploded into one (currency, rate) row per map entry."""
    return ticks.snapshot_ticks(_records(spark, folder))


def bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records whose payload is not a JSON object of code to rate, for quarantine."""
    return messages.bad_messages(_records(spark, folder))


BAD_MESSAGES_SQL = """
SELECT partition, "offset", decode(value) AS value,
       CASE WHEN value IS NULL THEN 'null_value' ELSE 'not_object' END AS reason
FROM rate_messages
WHERE value IS NULL OR NOT json_valid(decode(value)) OR json_type(decode(value)) <> 'OBJECT'
"""


def replayed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records that repeat an earlier record's payload byte for byte (producer retries)."""
    return messages.replayed_messages(_records(spark, folder))


REPLAYED_MESSAGES_SQL = """
WITH ranked AS (
  SELECT partition, "offset", value,
         first_value(partition) OVER w AS first_partition, first_value("offset") OVER w AS first_offset,
         row_number() OVER w AS rn
  FROM rate_messages WHERE value IS NOT NULL
  WINDOW w AS (PARTITION BY value ORDER BY "timestamp", partition, "offset"
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT partition, "offset", first_partition, first_offset FROM ranked WHERE rn > 1
"""


def messages_to_hourly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly rate statistics per currency from the topic history, by local hour of broker time."""
    records = _records(spark, folder)
    entries = ticks.snapshot_ticks(records, keep=("timestamp",))
    return stats.hourly_stats_by_time(entries, DEFAULT_TZ, time_col="timestamp")


MESSAGES_TO_HOURLY_STATS_SQL = f"""
WITH objs AS (SELECT "timestamp" AS t, decode(value) AS v FROM rate_messages
              WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'),
entries AS (SELECT t, e.key AS currency,
                   CASE WHEN e.type = 'NULL' THEN NULL WHEN e.type = 'VARCHAR' THEN e.value ->> '$'
                        ELSE CAST(e.value AS VARCHAR) END AS rate
            FROM objs, json_each(objs.v) e)
SELECT date_trunc('hour', timezone('Asia/Jerusalem', t)) AS hour_start, currency,
       avg(r) AS average_rate, min(r) AS min_rate, max(r) AS max_rate
FROM (SELECT *, {FLOAT_RATE} AS r FROM entries)
GROUP BY ALL
"""


def stamp_ingest_time(spark: SparkSession, folder: str, now: str = defaults.INGEST_NOW) -> DataFrame:
    """Snapshot ticks stamped with one ingest instant and filed under its local hour."""
    entries = ticks.snapshot_ticks(_records(spark, folder), keep=())
    return ticks.stamp_ingest_time(entries, instant(now), DEFAULT_TZ)


def replay_topic_to_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the hourly lake from the whole topic history, each tick stamped with its broker time.

    Replays agree because the stamp comes from the record, not the clock.
    Writes a fresh lake root and returns it read back.
    """
    entries = ticks.snapshot_ticks(_records(spark, folder), keep=("timestamp",))
    stamped = entries.select("currency", "rate", F.col("timestamp").alias("ts"))
    root = run_folder(spark, "replayed-lake")
    write_lake(stamped, root, DEFAULT_TZ, time_col="ts")
    return read_lake(spark, root)
