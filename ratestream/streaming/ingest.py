"""Streaming ingest: topic snapshots and dropped files into the lake and the raw table.

Each query uses Spark's file sink, whose commit log under the sink folder
gives exactly-once output across restarts: a restart on the same checkpoint
reads no record or file twice and skips none. Checkpoints must lie outside
the lake root, or the lake scan would read them as data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratestream import DEFAULT_TZ
from ratestream.functions.clock import hour_keys, local_ntz
from ratestream.operators.conform import code_ok
from ratestream.operators.ticks import snapshot_ticks, split_tick_lines
from ratestream.functions.payloads import parse_snapshot
from ratestream.functions.rates import float_rate
from ratestream.schemas import HOUR_KEYS
from ratestream.sources.files import list_dirs, path_exists
from ratestream.sources.lake import JSON_OPTIONS

# Files that a micro-batch of topic records adds to the folder of an hour at most.
FILES_PER_HOUR = 2


def _check_outside(checkpoint: str, root: str) -> None:
    if checkpoint.rstrip("/").startswith(root.rstrip("/") + "/"):
        raise ValueError("the checkpoint must lie outside the lake root")


def _trigger(writer, trigger: str | None):
    if trigger in (None, "available_now"):
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def _check_own_root(spark, root: str) -> None:
    """A stream's commit log hides all files that it does not list."""
    if list_dirs(spark, f"{root.rstrip('/')}/[^_.]*") and not path_exists(spark, f"{root.rstrip('/')}/_spark_metadata"):
        raise ValueError(f"{root} holds rows that were not written by a stream and would no longer be read; use another root")


def lake_writer(stream: DataFrame, root: str, checkpoint: str, fmt: str, trigger: str | None):
    _check_outside(checkpoint, root)
    _check_own_root(stream.sparkSession, root)
    writer = stream.writeStream.outputMode("append").format(fmt).partitionBy(*HOUR_KEYS)
    if fmt == "json":
        writer = writer.options(**JSON_OPTIONS)
    writer = writer.option("checkpointLocation", checkpoint).option("path", root)
    return _trigger(writer, trigger)


def by_hour(records: DataFrame, time_col: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Records of one local hour together in few tasks, so that a batch over many hours writes at most ``FILES_PER_HOUR`` files to each."""
    part = F.pmod(F.xxhash64("partition", "offset"), F.lit(FILES_PER_HOUR))
    return records.repartition(F.date_trunc("hour", local_ntz(F.col(time_col), tz)), part)


def _arrival(column: str | None) -> Column:
    return F.col(column) if column else F.current_timestamp()


def snapshot_stream_ticks(records: DataFrame, tz: str = DEFAULT_TZ, arrival: str | None = None) -> DataFrame:
    """Topic records to lake ticks stamped with ``arrival``, a column of the records, or else the micro-batch's processing time."""
    ticks = snapshot_ticks(records, keep=(arrival,) if arrival else ()).withColumn("ts", _arrival(arrival))
    return ticks.select("currency", "rate", "ts", *hour_keys(local_ntz(F.col("ts"), tz)))


def ingest_snapshots(
    records: DataFrame,
    root: str,
    checkpoint: str,
    tz: str = DEFAULT_TZ,
    trigger: str | None = None,
    fmt: str = "json",
    arrival: str | None = None,
) -> StreamingQuery:
    """Stream topic snapshots into the lake, one tick per map entry, filed by local arrival hour.

    ``records`` is any stream with a ``value`` column (the Kafka source, or a
    topic archive read as a stream). ``trigger`` is a processing-time
    interval such as ``"30 seconds"``; by default everything available is
    processed and the query stops. ``arrival`` names a column of the records to
    file them by, such as the broker's ``timestamp``, so that replays agree.
    """
    return lake_writer(snapshot_stream_ticks(records, tz, arrival), root, checkpoint, fmt, trigger).start()


def tick_file_stream(lines: DataFrame, tz: str = DEFAULT_TZ, arrival: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Dropped lines to (ticks with ``ingest_ts`` and hour keys, rejected lines with their file)."""
    parsed = split_tick_lines(lines)
    ticks = parsed.where("is_tick").withColumn("ingest_ts", _arrival(arrival))
    ticks = ticks.select("currency", "rate", "ts", "ingest_ts", *hour_keys(local_ntz(F.col("ingest_ts"), tz)))
    rejects = parsed.where(~F.col("is_tick")).select("file_name", "value")
    return ticks, rejects


def ingest_tick_files(
    lines: DataFrame,
    root: str,
    quarantine: str,
    checkpoint: str,
    tz: str = DEFAULT_TZ,
    trigger: str | None = "5 seconds",
    fmt: str = "json",
    arrival: str | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Stream dropped text files into the lake and their bad lines into a quarantine folder.

    Two queries over the same file source, each with its own checkpoint under
    ``checkpoint``, so each sink is exactly-once on its own. Ticks are filed by
    the local hour of their ingest time, like snapshot ingest, or of the column ``arrival``.
    """
    ticks, rejects = tick_file_stream(lines, tz, arrival)
    base = checkpoint.rstrip("/")
    tick_query = lake_writer(ticks, root, f"{base}/ticks", fmt, trigger).start()
    _check_outside(f"{base}/rejects", quarantine)
    reject_writer = (
        rejects.writeStream.outputMode("append")
        .format("json")
        .option("checkpointLocation", f"{base}/rejects")
        .option("path", quarantine)
    )
    reject_query = _trigger(reject_writer, trigger).start()
    return tick_query, reject_query


def raw_table_stream(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Topic records to (accepted raw-table rows, rejected entries with their rate text).

    ``ts`` of an accepted row is its insert time, as the table's default fills
    it. Its ``id`` follows from the record's partition and offset and the
    entry's place in the record, so a replay gives the same ids and no two rows
    share one (up to 2048 partitions, 4096 entries and 2^40 offsets).
    """
    entries = records.select("partition", "offset", F.posexplode(parse_snapshot(F.col("value"))).alias("place", "currency", "rate"))
    number = (F.col("offset") * 2048 + F.col("partition")) * 4096 + F.col("place")
    rate = float_rate(F.col("rate"))
    ok = code_ok(F.col("currency")) & rate.isNotNull()
    accepted = entries.where(ok).select(number.alias("id"), "currency", rate.alias("rate"), F.current_timestamp().alias("ts"))
    rejected = entries.where(~ok).select("currency", "rate")
    return accepted, rejected


def ingest_raw_ticks(
    records: DataFrame,
    table_path: str,
    quarantine: str,
    checkpoint: str,
    trigger: str | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Stream accepted snapshot entries into a Parquet raw table and rejects into quarantine.

    For a SQL database, write ``raw_table_stream``'s accepted rows with
    ``foreachBatch`` and a JDBC append instead; that path is at-least-once.
    """
    accepted, rejected = raw_table_stream(records)
    base = checkpoint.rstrip("/")
    q1 = _trigger(
        accepted.writeStream.outputMode("append").format("parquet")
        .option("checkpointLocation", f"{base}/accepted").option("path", table_path),
        trigger,
    ).start()
    q2 = _trigger(
        rejected.writeStream.outputMode("append").format("json")
        .option("checkpointLocation", f"{base}/rejects").option("path", quarantine),
        trigger,
    ).start()
    return q1, q2


def run_window_stream(stats: DataFrame, path: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Write windowed statistics to a Parquet folder in append mode."""
    writer = (
        stats.writeStream.outputMode("append").format("parquet")
        .option("checkpointLocation", checkpoint).option("path", path)
    )
    return _trigger(writer, trigger).start()


def ingest_raw_ticks_jdbc(
    records: DataFrame,
    table,
    quarantine: str,
    checkpoint: str,
    trigger: str | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Stream accepted snapshot entries into a SQL raw table through ``foreachBatch``.

    ``table`` is a :class:`ratestream.sinks.JdbcTable`; the database fills
    ``id`` and ``ts``, so only ``currency`` and ``rate`` are sent, in batched
    inserts. Each micro-batch is one append: a batch replayed after a
    failure between the insert and the checkpoint commit is inserted again
    (at-least-once). Rejects go to a quarantine folder through the file sink.
    """
    accepted, rejected = raw_table_stream(records)
    base = checkpoint.rstrip("/")

    def append_batch(batch: DataFrame, _epoch: int) -> None:
        table.append(batch.select("currency", "rate"))

    q1 = _trigger(
        accepted.writeStream.foreachBatch(append_batch).option("checkpointLocation", f"{base}/accepted"),
        trigger,
    ).start()
    q2 = _trigger(
        rejected.writeStream.outputMode("append").format("json")
        .option("checkpointLocation", f"{base}/rejects").option("path", quarantine),
        trigger,
    ).start()
    return q1, q2
