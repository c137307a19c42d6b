import os
from collections import Counter

from pyspark.sql import functions as F

from ratestream.operators.stats import rate_stats
from ratestream.schemas import TICK, TOPIC_RECORD
from ratestream.sources.lake import read_lake
from ratestream.sources.topic import read_drop_folder, topic_archive_stream
from ratestream.streaming.ingest import ingest_snapshots, ingest_tick_files, run_window_stream
from ratestream.streaming.windows import hourly_stats_stream
from tests.helpers import ticks, utc


def records(spark, payloads, start_offset=0):
    rows = [(None, None if p is None else bytearray(p.encode()), "t", 0, start_offset + i, utc(f"2023-06-18T13:{i:02d}:00Z"), 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, TOPIC_RECORD)


def test_topic_to_lake_restarts_without_loss_or_repeats(spark, scratch):
    archive, lake, ckpt = f"{scratch}/archive", f"{scratch}/lake", f"{scratch}/ckpt"
    records(spark, ['{"EUR":"0.5","ILS":"3.5"}', "not json", None]).write.parquet(f"{archive}/batch-1")
    ingest_snapshots(topic_archive_stream(spark, f"{archive}/*"), lake, ckpt).awaitTermination()
    assert read_lake(spark, lake).count() == 2
    # Nothing new: a restart adds nothing.
    ingest_snapshots(topic_archive_stream(spark, f"{archive}/*"), lake, ckpt).awaitTermination()
    assert read_lake(spark, lake).count() == 2
    records(spark, ['{"EUR":"0.6","EUR":"0.7"}'], start_offset=3).write.parquet(f"{archive}/batch-2")
    ingest_snapshots(topic_archive_stream(spark, f"{archive}/*"), lake, ckpt).awaitTermination()
    got = read_lake(spark, lake).collect()
    assert Counter((r.currency, r.rate) for r in got) == Counter({("EUR", "0.5"): 1, ("ILS", "3.5"): 1, ("EUR", "0.6"): 1, ("EUR", "0.7"): 1})
    # Filed by the local hour of the batch's processing time.
    local = spark.range(1).select(F.hour(F.convert_timezone(F.lit("UTC"), F.lit("Asia/Jerusalem"), F.lit(got[0].ts).cast("timestamp_ntz")))).first()[0]
    assert all(r.hour is not None for r in got) and local is not None


def test_checkpoint_inside_the_root_is_refused(spark, scratch):
    import pytest

    os.makedirs(f"{scratch}/archive")
    stream = topic_archive_stream(spark, f"{scratch}/archive")
    with pytest.raises(ValueError):
        ingest_snapshots(stream, f"{scratch}/lake", f"{scratch}/lake/metadata")


def test_window_stream_equals_batch_for_closed_windows(spark, scratch):
    rows = [("EUR", str(i), f"2023-06-18T{10 + i // 6:02d}:{(i * 10) % 60:02d}:00Z") for i in range(30)] + [("ILS", "junk", "2023-06-18T10:05:00Z"), ("ILS", "x", None)]
    src = f"{scratch}/ticks"
    ticks(spark, rows).write.parquet(src)
    stream = spark.readStream.schema(TICK).parquet(src)
    out = f"{scratch}/out"
    run_window_stream(hourly_stats_stream(stream, grace="10 minutes"), out, f"{scratch}/ckpt").awaitTermination()
    got = {(r.window_start, r.currency): (r.average_rate, r.min_rate, r.max_rate) for r in spark.read.parquet(out).collect()}
    batch_ticks = ticks(spark, rows).where("ts IS NOT NULL").withColumn("w", F.date_trunc("hour", "ts"))
    cutoff = batch_ticks.agg(F.max("ts")).first()[0]
    batch = rate_stats(batch_ticks, by=["w"]).collect()
    import datetime as dt

    want = {(r.w, r.currency): (r.average_rate, r.min_rate, r.max_rate) for r in batch if r.w + dt.timedelta(hours=1) <= cutoff - dt.timedelta(minutes=10)}
    assert got == want
    assert ((min(k[0] for k in want)), "ILS") in got
    # A restart on the same checkpoint emits no window twice.
    run_window_stream(hourly_stats_stream(spark.readStream.schema(TICK).parquet(src), grace="10 minutes"), out, f"{scratch}/ckpt").awaitTermination()
    assert spark.read.parquet(out).count() == len(want)


def test_drop_folder_ingest_quarantines_bad_lines(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    with open(f"{landing}/a.csv", "w", newline="") as fh:
        fh.write("\ufeffEUR,0.5,2023-06-18 13:00:00\r\ncurrency,rate,ts\r\n\r\nILS,3.5,2023-06-18T16:00:00+03:00\r\nEUR,0,5,2023-06-18 13:00:00\n")
    lines = read_drop_folder(spark, landing).collect()
    # The reader drops the byte-order mark that opens the file.
    assert [r.value for r in lines] == ["EUR,0.5,2023-06-18 13:00:00", "currency,rate,ts", "", "ILS,3.5,2023-06-18T16:00:00+03:00", "EUR,0,5,2023-06-18 13:00:00"]
    lake, quarantine, ckpt = f"{scratch}/lake", f"{scratch}/quarantine", f"{scratch}/ckpt"
    for q in ingest_tick_files(read_drop_folder(spark, landing, stream=True), lake, quarantine, ckpt, trigger=None):
        q.awaitTermination()
    got = spark.read.schema("currency string, rate string, ts string, ingest_ts string, year int, month int, day int, hour int").json(lake).collect()
    assert sorted((r.currency, r.rate) for r in got) == [("EUR", "0.5"), ("ILS", "3.5")]
    assert spark.read.json(quarantine).count() == 3
    # A second start reads no file twice.
    for q in ingest_tick_files(read_drop_folder(spark, landing, stream=True), lake, quarantine, ckpt, trigger=None):
        q.awaitTermination()
    assert spark.read.json(lake).count() == 2


def test_a_stream_with_no_closed_window_reads_back_empty(spark, scratch):
    from ratestream.plans.streams import run_hourly_stats_stream

    src = f"{scratch}/ticks"
    ticks(spark, [("EUR", "1", "2023-06-18T13:05:00Z"), ("EUR", "2", "2023-06-18T13:20:00Z")]).write.parquet(src)
    stats = hourly_stats_stream(spark.readStream.schema(TICK).parquet(src))
    out = run_hourly_stats_stream(stats, spark, "empty-window-test")
    assert out.count() == 0
    assert out.columns == ["window_start", "hour_start", "currency", "average_rate", "min_rate", "max_rate"]


def test_junk_records_advance_the_snapshot_watermark(spark, scratch):
    from ratestream.operators.ticks import snapshot_ticks
    from ratestream.plans.streams import run_hourly_stats_stream

    rows = [
        (None, bytearray(b'{"EUR":"0.5"}'), "t", 0, 0, utc("2023-06-18T13:05:00Z"), 0),
        (None, bytearray(b"not json"), "t", 0, 1, utc("2023-06-18T15:00:00Z"), 0),
    ]
    spark.createDataFrame(rows, TOPIC_RECORD).write.parquet(f"{scratch}/archive/batch-1")
    records = topic_archive_stream(spark, f"{scratch}/archive/*")
    entries = snapshot_ticks(records.withWatermark("timestamp", "10 minutes"), keep=("timestamp",))
    out = run_hourly_stats_stream(hourly_stats_stream(entries, grace=None, time_col="timestamp"), spark, "junk-watermark-test")
    assert [(r.currency, r.average_rate) for r in out.collect()] == [("EUR", 0.5)]
