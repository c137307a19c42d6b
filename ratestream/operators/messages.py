"""Checks on topic records and raw feed responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratestream.functions.payloads import encode_snapshot, extract_rates, extract_spot, is_json_object, parse_snapshot


def parsed_snapshots(records: DataFrame) -> DataFrame:
    """Each record's identity with its payload parsed as a rates map."""
    return records.select("partition", "offset", parse_snapshot(F.col("value")).alias("rates"))


def bad_messages(records: DataFrame) -> DataFrame:
    """Records whose payload is null or not one JSON object, with the reason."""
    text = F.col("value").cast("string")
    flagged = records.select(
        "partition",
        "offset",
        text.alias("value"),
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(~is_json_object(text), F.lit("not_object"))
        .alias("reason"),
    )
    return flagged.where(F.col("reason").isNotNull())


def replayed_messages(records: DataFrame) -> DataFrame:
    """Records that repeat an earlier record's payload byte for byte, with the first record.

    Records are ordered by (timestamp, partition, offset). Payloads are keyed
    by their SHA-256 digest and length, so only 40 bytes per record travel in
    the shuffles. The earliest record per payload comes from a partial
    ``min`` aggregation, which keeps a hot payload (say, many ``{}``) to one
    buffer per task, and the join back has one row per payload on its
    build side.
    """
    keyed = records.where(F.col("value").isNotNull()).select(
        "partition",
        "offset",
        F.struct("timestamp", "partition", "offset").alias("pos"),
        F.sha2(F.col("value"), 256).alias("digest"),
        F.length("value").alias("size"),
    )
    first = keyed.groupBy("digest", "size").agg(F.min("pos").alias("first"))
    joined = keyed.join(first, ["digest", "size"])
    return joined.where(F.col("pos") != F.col("first")).select(
        "partition",
        "offset",
        F.col("first.partition").alias("first_partition"),
        F.col("first.offset").alias("first_offset"),
    )


def classify_feed_bodies(polls: DataFrame) -> DataFrame:
    """Each feed response as ``timeout``, ``error``, ``rates``, ``spot`` or ``invalid``."""
    body = F.col("body")
    top = parse_snapshot(body)
    rates = extract_rates(body)
    spot = extract_spot(body)
    kind = (
        F.when(F.col("status").isNull(), F.lit("timeout"))
        .when((F.col("status") != 200) | F.coalesce(F.map_contains_key(top, F.lit("errors")), F.lit(False)), F.lit("error"))
        .when(rates.isNotNull(), F.lit("rates"))
        .when(spot["currency"].isNotNull() & spot["rate"].isNotNull(), F.lit("spot"))
        .otherwise(F.lit("invalid"))
    )
    return polls.select("poll_id", "requested_at", kind.alias("kind"))


def feed_rates(polls: DataFrame) -> DataFrame:
    """Each poll with the rates map of its response (null when it has none)."""
    return polls.select("poll_id", extract_rates(F.col("body")).alias("rates"))


def feed_spots(polls: DataFrame) -> DataFrame:
    """Each poll with the spot quote fields of its response."""
    spot = extract_spot(F.col("body"))
    return polls.select("poll_id", spot["currency"].alias("currency"), spot["rate"].alias("rate"))


def encoded_snapshots(polls: DataFrame) -> DataFrame:
    """Topic payload bytes for each poll that has a rates map."""
    rated = feed_rates(polls).where(F.col("rates").isNotNull())
    return rated.select("poll_id", encode_snapshot(F.col("rates")).alias("value"))


def feed_to_topic(polls: DataFrame) -> DataFrame:
    """Snapshot records for the rates topic: one per successful poll with a rates object."""
    rates = extract_rates(F.col("body"))
    usable = polls.where((F.col("status") == 200) & rates.isNotNull())
    return usable.select("poll_id", "requested_at", F.to_json(rates).alias("value"))
