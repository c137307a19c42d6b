"""Streaming jobs run over tables of a folder read as streams.

A table of the folder is read with the file stream source, which delivers its
files as one micro-batch; each job then runs with an available-now
trigger into its sink and is read back. Checkpoints and sinks go to a new
run folder under ``spark.checkpoint.dir``. A deployed job starts the same
queries on the Kafka source or the landing folder with a processing-time
trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratestream import DEFAULT_TZ
from ratestream.plans import defaults
from ratestream.plans.line_reports import PARSE_TICK_LINES_SQL
from ratestream.plans.oracle import FLOAT_RATE, REPORT_END
from ratestream.plans.rollup import rollup_run
from ratestream.schemas import LAKE_TICK, LATEST_RATE, LEDGER, RAW_TABLE, RAW_TICK, STORED_STATS, TICK_LINE, TOPIC_RECORD
from ratestream.session import run_folder
from ratestream.sinks.tables import FolderTable
from ratestream.sources.lake import read_lake, read_lake_roots
from ratestream.sources.tables import stream_table
from ratestream.streaming.ingest import ingest_raw_ticks, ingest_snapshots, ingest_tick_files, lake_writer, run_window_stream
from ratestream.streaming.latest import keep_latest_rates
from ratestream.streaming.watch import rate_moves, ticks_sent_once
from ratestream.streaming.windows import hourly_stats_stream
from ratestream.operators.ticks import snapshot_ticks


def _await(*queries) -> None:
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def run_hourly_stats_stream(stats: DataFrame, spark: SparkSession, purpose: str) -> DataFrame:
    """Run a windowed statistics stream to completion and read what it emitted."""
    base = run_folder(spark, purpose)
    query = run_window_stream(stats, f"{base}/out", f"{base}/checkpoint")
    _await(query)
    # The schema is given so a stream that emitted no window reads back empty.
    return spark.read.schema(stats.schema).parquet(f"{base}/out")


def stream_hourly_stats(spark: SparkSession, folder: str, grace: str = defaults.GRACE) -> DataFrame:
    """One-hour tumbling-window rate statistics per currency over the lake's ticks, each window once it closes."""
    ticks = stream_table(spark, folder, "lake_ticks", LAKE_TICK)
    stats = hourly_stats_stream(ticks, DEFAULT_TZ, grace)
    return run_hourly_stats_stream(stats, spark, "stream-hourly-stats")


STREAM_HOURLY_STATS_SQL = f"""
WITH t AS (SELECT *, {FLOAT_RATE} AS r, date_trunc('hour', ts) AS w FROM lake_ticks WHERE ts IS NOT NULL)
SELECT w AS window_start, timezone('Asia/Jerusalem', w) AS hour_start, currency,
       avg(r) AS average_rate, min(r) AS min_rate, max(r) AS max_rate
FROM t WHERE w + INTERVAL 1 HOUR <= (SELECT max(ts) FROM t) - INTERVAL 10 MINUTE
GROUP BY ALL
"""


def stream_snapshot_hourly_stats(spark: SparkSession, folder: str, grace: str = defaults.GRACE) -> DataFrame:
    """Hourly rate statistics straight from topic snapshots, windowed on each record's broker time."""
    records = stream_table(spark, folder, "rate_messages", TOPIC_RECORD)
    # The watermark is set on the records, so every record received advances
    # it, including those whose payload holds no rates.
    entries = snapshot_ticks(records.withWatermark("timestamp", grace), keep=("timestamp",))
    stats = hourly_stats_stream(entries, DEFAULT_TZ, None, time_col="timestamp")
    return run_hourly_stats_stream(stats, spark, "stream-snapshot-stats")


STREAM_SNAPSHOT_HOURLY_STATS_SQL = f"""
WITH objs AS (SELECT "timestamp" AS ts, decode(value) AS v FROM rate_messages
              WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'),
entries AS (SELECT ts, e.key AS currency,
                   CASE WHEN e.type = 'NULL' THEN NULL WHEN e.type = 'VARCHAR' THEN e.value ->> '$'
                        ELSE CAST(e.value AS VARCHAR) END AS rate
            FROM objs, json_each(objs.v) e),
t AS (SELECT *, {FLOAT_RATE} AS r, date_trunc('hour', ts) AS w FROM entries)
SELECT w AS window_start, timezone('Asia/Jerusalem', w) AS hour_start, currency,
       avg(r) AS average_rate, min(r) AS min_rate, max(r) AS max_rate
FROM t WHERE w + INTERVAL 1 HOUR <= (SELECT max("timestamp") FROM rate_messages) - INTERVAL 10 MINUTE
GROUP BY ALL
"""


def topic_to_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Stream snapshot records into a fresh hourly lake, filed by local arrival hour; read it back."""
    records = stream_table(spark, folder, "rate_messages", TOPIC_RECORD)
    base = run_folder(spark, "topic-to-lake")
    query = ingest_snapshots(records, f"{base}/lake", f"{base}/checkpoint", DEFAULT_TZ)
    _await(query)
    return read_lake(spark, f"{base}/lake")


def topic_to_raw_table(spark: SparkSession, folder: str) -> DataFrame:
    """Stream accepted snapshot entries into a raw rates table, rejects into quarantine; read the table."""
    records = stream_table(spark, folder, "rate_messages", TOPIC_RECORD)
    base = run_folder(spark, "topic-to-raw")
    accepted, rejected = ingest_raw_ticks(records, f"{base}/raw_ticks", f"{base}/quarantine", f"{base}/checkpoint")
    _await(accepted, rejected)
    return spark.read.schema(RAW_TABLE).parquet(f"{base}/raw_ticks").select(*RAW_TICK.names)


def latest_rates(spark: SparkSession, folder: str) -> DataFrame:
    """A table with each currency's newest rate, kept up to date from the snapshot topic; read it back."""
    base = run_folder(spark, "latest-rates")
    table = FolderTable(spark, f"{base}/latest_rates", LATEST_RATE)
    _await(keep_latest_rates(stream_table(spark, folder, "rate_messages", TOPIC_RECORD), table, f"{base}/checkpoint"))
    table.spark = spark
    return table.read().select("currency", "rate", "updated_at")


LATEST_RATES_SQL = f"""
WITH objs AS (SELECT "timestamp" AS ts, "partition" AS p, "offset" AS o, decode(value) AS v FROM rate_messages
              WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'),
entries AS (SELECT ts, p, o, e.key AS currency,
                   CASE WHEN e.type = 'NULL' THEN NULL WHEN e.type = 'VARCHAR' THEN e.value ->> '$'
                        ELSE CAST(e.value AS VARCHAR) END AS rate
            FROM objs, json_each(objs.v) e)
SELECT currency, {FLOAT_RATE} AS rate, ts AS updated_at FROM entries WHERE {FLOAT_RATE} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY currency ORDER BY ts DESC, p DESC, o DESC, {FLOAT_RATE} DESC) = 1
"""


def land_and_roll_up(
    records: DataFrame, lines: DataFrame, base: str, ledger_table, stats_table, now, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Land topic records and dropped lines in the hourly lake and roll up both together; returns the statistics added.

    Each writer has its own lake root and checkpoint under ``base``, so either
    can be repeated or restarted without landing anything twice. Records are
    filed by their broker time, lines by the time their file landed; lines that
    are not ticks go to ``base/quarantine``. One aggregation covers both roots.
    """
    topic = ingest_snapshots(records, f"{base}/lake/topic", f"{base}/checkpoints/topic", tz, arrival="timestamp")
    files = ingest_tick_files(
        lines, f"{base}/lake/files", f"{base}/quarantine", f"{base}/checkpoints/files", tz, trigger=None, arrival="file_modified"
    )
    _await(topic, *files)
    spark = records.sparkSession
    lake = read_lake_roots(spark, [(f"{base}/lake/{writer}", "json", "hive") for writer in ("topic", "files")])
    added, _ = rollup_run(spark, lake, ledger_table, stats_table, now, tz=tz)
    return added


def feeds_to_hourly_stats(spark: SparkSession, folder: str, now: str = defaults.REPORT_NOW) -> DataFrame:
    """Hourly statistics per currency over the snapshot topic and the dropped files together."""
    base = run_folder(spark, "feeds")
    ledger = FolderTable(spark, f"{base}/progress_log", LEDGER)
    stats = FolderTable(spark, f"{base}/hour_stats", STORED_STATS, id_column="id")
    records, lines = stream_table(spark, folder, "rate_messages", TOPIC_RECORD), stream_table(spark, folder, "tick_lines", TICK_LINE)
    return land_and_roll_up(records, lines, base, ledger, stats, now)


FEEDS_TO_HOURLY_STATS_SQL = f"""
WITH objs AS (SELECT "timestamp" AS ts, decode(value) AS v FROM rate_messages
              WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'),
ticks AS (
    SELECT ts, e.key AS currency,
           CASE WHEN e.type = 'NULL' THEN NULL WHEN e.type = 'VARCHAR' THEN e.value ->> '$' ELSE CAST(e.value AS VARCHAR) END AS rate
    FROM objs, json_each(objs.v) e
    UNION ALL SELECT file_modified, currency, rate FROM ({PARSE_TICK_LINES_SQL}) JOIN tick_lines USING (file_name, line_no))
SELECT date_trunc('hour', timezone('Asia/Jerusalem', ts)) AS hour_start, currency,
       avg({FLOAT_RATE}) AS average_rate, min({FLOAT_RATE}) AS min_rate, max({FLOAT_RATE}) AS max_rate
FROM ticks WHERE date_trunc('hour', timezone('Asia/Jerusalem', ts)) < {REPORT_END} GROUP BY ALL
"""


def rate_move_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """An alert each time a currency on the snapshot topic has moved two percent since its last alert."""
    alerts = rate_moves(stream_table(spark, folder, "rate_messages", TOPIC_RECORD))
    base = run_folder(spark, "rate-move-alerts")
    _await(run_window_stream(alerts, f"{base}/alerts", f"{base}/checkpoint"))
    return spark.read.schema(alerts.schema).parquet(f"{base}/alerts")


def land_topic_once(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot topic streamed into the hourly lake, without messages that the producer's retries sent again."""
    ticks = ticks_sent_once(stream_table(spark, folder, "rate_messages", TOPIC_RECORD))
    base = run_folder(spark, "topic-once")
    _await(lake_writer(ticks, f"{base}/lake", f"{base}/checkpoint", "json", None).start())
    return read_lake(spark, f"{base}/lake")


# Without the rates, since number text may be written differently.
LAND_TOPIC_ONCE_SQL = """
WITH sent AS (SELECT *, lag("timestamp") OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS before FROM rate_messages),
objs AS (SELECT "timestamp" AS ts, decode(value) AS v FROM sent
         WHERE (before IS NULL OR "timestamp" - before > INTERVAL 1 HOUR)
           AND value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT')
SELECT e.key AS currency, ts, year(l)::INT AS year, month(l)::INT AS month, day(l)::INT AS day, hour(l)::INT AS hour
FROM (SELECT *, timezone('Asia/Jerusalem', ts) AS l FROM objs) o, json_each(o.v) e
"""
