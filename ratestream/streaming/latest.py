"""A table with the newest rate of each currency, kept up to date from the snapshot topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratestream.functions.rates import float_rate
from ratestream.operators.ticks import snapshot_ticks
from ratestream.schemas import LATEST_RATE
from ratestream.sinks.tables import FolderTable
from ratestream.streaming.ingest import _trigger


def record_rates(records: DataFrame) -> DataFrame:
    """Every entry of the topic's snapshots that has a float rate, with the record it stands in."""
    entries = snapshot_ticks(records, keep=("timestamp", "partition", "offset"))
    rates = entries.select("currency", float_rate(F.col("rate")).alias("rate"), F.col("timestamp").alias("updated_at"), "partition", "offset")
    return rates.where("rate is not null")


def newest_rates(rates: DataFrame) -> DataFrame:
    """One row per currency: its rate in the newest record, by time, partition and offset.

    If that record repeats the code, the greatest rate counts. The order of
    the rows does not matter, so parts can be merged in any order and twice.
    """
    newest = F.max(F.struct("updated_at", "partition", "offset", "rate")).alias("newest")
    return rates.groupBy("currency").agg(newest).select("currency", "newest.*").select(*LATEST_RATE.names)


def keep_latest_rates(records: DataFrame, table: FolderTable, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Merge each micro-batch of topic records into the table of newest rates.

    A batch is reduced to one row per currency before it meets the table, and
    the table's new version appears as a whole. A late record never replaces a
    newer rate, and a batch that is repeated after a failure changes nothing.
    """

    def merge(batch: DataFrame, _number: int) -> None:
        table.spark = batch.sparkSession
        table.replace(newest_rates(table.read().unionByName(newest_rates(record_rates(batch)))).coalesce(1))

    return _trigger(records.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint), trigger).start()
