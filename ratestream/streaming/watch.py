"""Streams that remember something about each key: what moved since the last alert, and what was sent before.

Spark keeps the state in the query's checkpoint, so a restart goes on where the
last batch stopped. Rows of a key reach a function together; they are Arrow
batches of the micro-batch, whose size the source's rate limit bounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ratestream import DEFAULT_TZ
from ratestream.functions.clock import hour_keys, local_ntz
from ratestream.operators.market import positive
from ratestream.operators.ticks import snapshot_ticks
from ratestream.streaming.ingest import by_hour
from ratestream.streaming.latest import record_rates

ORDER = ["at", "partition", "offset"]
GROUPS = 1024  # of payloads whose last times are kept together


def rate_moves(records: DataFrame, move: float = 0.02) -> DataFrame:
    """An alert each time a currency has moved by ``move`` since its last alert, up or down.

    The first usable rate of a currency is its first base; the rate of an
    alert is the next one. Records count in the order of their time, partition
    and offset within a micro-batch.
    """
    rates = record_rates(records).withColumn("rate", positive(F.col("rate"))).where("rate is not null")
    rates = rates.select("currency", F.unix_micros("updated_at").alias("at"), "partition", "offset", "rate")

    def watch(key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        # A code that repeats in one record counts with its greatest rate.
        rows = pd.concat(batches).groupby(ORDER, as_index=False)["rate"].max().sort_values(ORDER)
        base, alerts = state.get[0] if state.exists else None, []
        for at, partition, offset, rate in rows.itertuples(index=False):
            rate = float(rate)
            change = 0.0 if base is None else rate / base - 1
            if abs(change) >= move:
                alerts.append((key[0], partition, offset, at, rate, base, change))
            if base is None or abs(change) >= move:
                base = rate
        state.update((base,))
        yield pd.DataFrame(alerts, columns=["currency", "partition", "offset", "at", "rate", "base_rate", "change"])

    schema = "currency string, partition int, offset long, at long, rate float, base_rate float, change double"
    alerts = rates.groupBy("currency").applyInPandasWithState(watch, schema, "base double", "append", GroupStateTimeout.NoTimeout)
    return alerts.select("currency", "partition", "offset", F.timestamp_micros("at").alias("alert_at"), "rate", "base_rate", "change")


def first_sent(records: DataFrame, bound_seconds: int = 3600, late: str = "1 day") -> DataFrame:
    """Topic records without those whose payload was sent before, at most ``bound_seconds`` earlier.

    A payload that keeps being sent is left out however long that goes on. Per
    payload only the last time is remembered, under its digest, and forgotten
    once the stream is ``late`` past the bound; the topic may deliver records so
    much out of order, and older ones are not read. Records without a payload
    are left out; they hold no rates. Payloads are dealt out to ``GROUPS``
    groups, each handled at once, since a call for every payload takes far longer
    than its comparison.
    """
    sent = records.withWatermark("timestamp", late).where("value is not null")
    sent = sent.select("timestamp", F.sha2("value", 256).alias("digest"), F.unix_micros("timestamp").alias("at"), "partition", "offset", "value")
    sent = sent.withColumn("group", F.pmod(F.xxhash64("digest"), F.lit(GROUPS)))
    bound = bound_seconds * 1_000_000

    def watch(_key: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        rows = pd.concat(batches, ignore_index=True).sort_values(ORDER)
        digests, times = state.get if state.exists else ("", "")
        known = pd.Series([int(t) for t in times.split()], index=digests.split(), dtype="int64")
        before = rows.groupby("digest")["at"].shift()
        before = before.where(before.notna(), rows["digest"].map(known))
        new = ~(rows["at"] - before <= bound)
        last = pd.concat([known, rows.groupby("digest")["at"].max()]).groupby(level=0).max()
        now = state.getCurrentWatermarkMs()
        last = last[(last + bound) // 1000 >= now]
        state.update((" ".join(last.index), " ".join(map(str, last))))
        state.setTimeoutTimestamp(max((int(last.max()) + bound) // 1000 if len(last) else 0, now) + 1)
        yield rows.loc[new, ["at", "partition", "offset", "value"]]

    schema = "at long, partition int, offset long, value binary"
    kept = sent.groupBy("group").applyInPandasWithState(watch, schema, "digests string, times string", "append", GroupStateTimeout.EventTimeTimeout)
    return kept.select("partition", "offset", F.timestamp_micros("at").alias("timestamp"), "value")


def ticks_sent_once(records: DataFrame, tz: str = DEFAULT_TZ, bound_seconds: int = 3600) -> DataFrame:
    """Lake ticks of topic records, without those of the producer's retries, filed by the records' time."""
    ticks = snapshot_ticks(by_hour(first_sent(records, bound_seconds), "timestamp", tz), keep=("timestamp",)).withColumnRenamed("timestamp", "ts")
    return ticks.select("currency", "rate", "ts", *hour_keys(local_ntz(F.col("ts"), tz)))
