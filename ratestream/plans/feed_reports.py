"""Reports over raw responses of the rates feed (table ``feed_polls``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratestream.operators import conform, messages, ticks
from pyspark.sql.types import LongType, StructField, StructType

from ratestream.schemas import RAW_TABLE
from ratestream.session import run_folder
from ratestream.sinks.tables import FolderTable
from ratestream.sources.lake import JSON_OPTIONS
from ratestream.sources.tables import read_table


def _polls(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_polls")


def extract_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The rates map of each feed response envelope (null when it has none)."""
    return messages.feed_rates(_polls(spark, folder))


def extract_spot(spark: SparkSession, folder: str) -> DataFrame:
    """The single-pair spot quote (base code and amount) of each feed response."""
    return messages.feed_spots(_polls(spark, folder))


_OBJECT_BODY = "json_valid(body) AND json_type(body) = 'OBJECT'"


def _text_at(path: str) -> str:
    """JSON text at a path as the reports render it: strings as they are, other values as JSON."""
    return (
        f"CASE WHEN json_type(body, '{path}') = 'VARCHAR' THEN json_extract_string(body, '{path}') "
        f"WHEN json_type(body, '{path}') IN ('NULL') THEN NULL ELSE CAST(json_extract(body, '{path}') AS VARCHAR) END"
    )


EXTRACT_SPOT_SQL = f"""
WITH objects AS (SELECT poll_id, body FROM feed_polls WHERE {_OBJECT_BODY}),
spots AS (SELECT poll_id, {_text_at('$.data.base')} AS currency, {_text_at('$.data.amount')} AS rate
          FROM objects WHERE json_type(body, '$.data') = 'OBJECT')
SELECT p.poll_id, spots.currency, spots.rate FROM feed_polls p LEFT JOIN spots USING (poll_id)
"""


def encode_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Rates maps of the feed responses encoded as JSON message bytes for the topic."""
    return messages.encoded_snapshots(_polls(spark, folder))


def classify_feed_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed response classified as rates, spot, error, timeout or invalid."""
    return messages.classify_feed_bodies(_polls(spark, folder))


CLASSIFY_FEED_BODIES_SQL = """
SELECT poll_id, requested_at,
  CASE WHEN status IS NULL THEN 'timeout'
       WHEN status <> 200 OR (json_valid(body) AND json_type(body) = 'OBJECT' AND json_exists(body, '$.errors')) THEN 'error'
       WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data.rates') = 'OBJECT' THEN 'rates'
       WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data.base') NOT IN ('NULL')
            AND json_type(body, '$.data.amount') NOT IN ('NULL') THEN 'spot'
       ELSE 'invalid' END AS kind
FROM feed_polls
"""


def feed_to_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """One tick per rates entry of each usable feed response, stamped with the poll time."""
    return ticks.feed_ticks(_polls(spark, folder))


FEED_TO_TICKS_SQL = f"""
WITH rated AS (SELECT poll_id, requested_at, json_extract(body, '$.data.rates') AS rates FROM feed_polls
               WHERE {_OBJECT_BODY} AND json_type(body, '$.data') = 'OBJECT' AND json_type(body, '$.data.rates') = 'OBJECT')
SELECT poll_id, e.key AS currency,
       CASE WHEN e.type = 'VARCHAR' THEN e.value ->> '$' WHEN e.type = 'NULL' THEN NULL ELSE CAST(e.value AS VARCHAR) END AS rate,
       requested_at AS ts
FROM rated, json_each(rated.rates) e
"""


def spot_quotes_to_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """One tick per spot quote response, stamped with the poll time."""
    return ticks.spot_ticks(_polls(spark, folder))


SPOT_QUOTES_TO_TICKS_SQL = """
SELECT poll_id, json_extract_string(body, '$.data.base') AS currency,
       json_extract_string(body, '$.data.amount') AS rate, requested_at AS ts
FROM feed_polls
WHERE json_valid(body) AND json_type(body) = 'OBJECT'
  AND json_extract_string(body, '$.data.base') IS NOT NULL
  AND json_extract_string(body, '$.data.amount') IS NOT NULL
"""


def feed_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Keyless snapshot records for the rates topic, one per successful poll with a rates object.

    ``ratestream.sinks.publish_snapshots`` sends them to a broker.
    """
    return messages.feed_to_topic(_polls(spark, folder))


def spot_quotes_to_raw_table(spark: SparkSession, folder: str) -> DataFrame:
    """Insert spot quotes into a raw rates table under its column rules; rejects go to quarantine.

    Returns the rows the table received, with the insert time as ``ts``.
    """
    quotes = ticks.spot_ticks(_polls(spark, folder))
    accepted, rejected = conform.split_raw(quotes.drop("ts"), keep=("poll_id",))
    base = run_folder(spark, "raw")
    schema = StructType([StructField("poll_id", LongType()), *RAW_TABLE.fields])
    table = FolderTable(spark, f"{base}/raw_ticks", schema, id_column="id")
    table.append(accepted.select("poll_id", "currency", "rate", "ts"))
    rejected.write.mode("append").options(**JSON_OPTIONS).json(f"{base}/quarantine")
    return table.read().select("poll_id", "currency", "rate", "ts")
