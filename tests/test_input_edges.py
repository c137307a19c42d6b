"""Inputs that once were easy to lose: old files, folder tables, null codes, odd JSON, other session zones."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from ratestream.cli import main
from ratestream.functions.clock import hour_label, hours_between, utc_ntz_to_instant
from ratestream.functions.payloads import extract_rates, parse_snapshot
from ratestream.operators.reconcile import reconcile
from ratestream.plans import streams
from ratestream.plans.rollup import append_once
from ratestream.schemas import STORED_STATS
from ratestream.sinks.lake import write_lake
from ratestream.sinks.tables import FolderTable
from ratestream.sources.lake import read_lake
from ratestream.sources.topic import read_drop_folder
from ratestream.streaming.ingest import ingest_tick_files
from tests.helpers import hour, ticks

STATS = "hour_start timestamp_ntz, currency string, average_rate double, min_rate float, max_rate float"


def test_stream_reads_files_of_any_age_and_keeps_inner_carriage_returns(spark, scratch):
    os.makedirs(f"{scratch}/landing")
    for name, age in (("new.txt", 0), ("old.txt", 10 * 86400)):
        with open(f"{scratch}/landing/{name}", "wb") as file:
            file.write(f"{name},1.5,2023-10-18 13:00:00\r\na\rb\n".encode())
        os.utime(f"{scratch}/landing/{name}", (time.time() - age,) * 2)
        lines = read_drop_folder(spark, f"{scratch}/landing", stream=True)
        for query in ingest_tick_files(lines, f"{scratch}/lake", f"{scratch}/bad", f"{scratch}/ck", trigger=None):
            query.awaitTermination()
    assert {r.currency for r in read_lake(spark, f"{scratch}/lake").collect()} == {"new.txt", "old.txt"}
    assert [r.value for r in spark.read.json(f"{scratch}/bad").collect()] == ["a\rb"] * 2


def test_streams_read_tables_of_several_files(spark, scratch, data_dir):
    for name in ("lake_ticks", "rate_messages"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for job in (streams.stream_hourly_stats, streams.stream_snapshot_hourly_stats, streams.topic_to_lake, streams.topic_to_raw_table):
        assert job(spark, scratch).count() == job(spark, f"{data_dir}/sf0.001").count() > 0


def test_batch_and_stream_writers_refuse_each_others_roots(spark, scratch):
    os.makedirs(f"{scratch}/landing")
    with open(f"{scratch}/landing/a.txt", "w") as file:
        file.write("BTC,1.5,2023-10-18 13:00:00\n")
    rows = ticks(spark, [("BTC", "1", "2023-10-18T13:00:00Z")])
    write_lake(rows, f"{scratch}/batch")
    start = lambda root: ingest_tick_files(read_drop_folder(spark, f"{scratch}/landing", stream=True), root, f"{scratch}/bad", f"{scratch}/ck", trigger=None)
    with pytest.raises(ValueError, match="another root"):
        start(f"{scratch}/batch")
    for query in start(f"{scratch}/stream"):
        query.awaitTermination()
    with pytest.raises(ValueError, match="another root"):
        write_lake(rows, f"{scratch}/stream")


def test_append_once_knows_null_codes(spark, scratch):
    table = FolderTable(spark, f"{scratch}/stats", STORED_STATS, id_column="id")
    stats = spark.createDataFrame([(hour("2023-10-18 13:00:00"), c, 1.0, 1.0, 1.0) for c in (None, "BTC")], STATS)
    assert append_once(stats, table).count() == 2
    assert append_once(stats, table).count() == 0


def test_reconcile_lists_nan_and_infinity_against_numbers(spark):
    values = [(1.0, float("nan")), (float("nan"), 1.0), (1.0, float("inf")), (float("inf"), 1.0), (float("nan"),) * 2, (float("inf"),) * 2, (1.0, 1.0 + 1e-9)]
    side = lambda k: [(hour("2023-10-18 13:00:00"), f"C{i}", v[k], 1.0, 1.0) for i, v in enumerate(values)]
    stored = spark.createDataFrame(side(0), STATS).withColumn("id", F.monotonically_increasing_id())
    assert {r.currency for r in reconcile(stored, spark.createDataFrame(side(1), STATS)).collect()} == {"C0", "C1", "C2", "C3"}


def test_payloads_must_be_one_strict_object(spark):
    odd = ['{"BTC":"1"} xyz', '{"BTC":"1"}{"BTC":"2"}', "{'BTC':'1'}", '{"BTC":NaN}', "NaN", "null", "", "[{}]", None]
    good = ['{"BTC":"1","BTC":"2"}', " {} \n"]
    df = spark.createDataFrame([(t,) for t in odd + good], "t string")
    assert [r[0] is None for r in df.select(F.map_entries(parse_snapshot(F.col("t")))).collect()] == [True] * len(odd) + [False] * 2
    feed = spark.createDataFrame([('{"data":{"rates":{"BTC":"1"}}}',), ('{"data":{"rates":{"BTC":"1"}}} x',)], "t string")
    assert [r[0] for r in feed.select(extract_rates(F.col("t"))).collect()] == [{"BTC": "1"}, None]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_local_hours_do_not_depend_on_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30, 0, 123456), dt.datetime(2024, 3, 10, 3))], "a timestamp_ntz, b timestamp_ntz")
        row = df.select(hour_label(F.col("a")), hours_between(F.col("a"), F.col("b")), F.unix_micros(utc_ntz_to_instant(F.col("a")))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(row) == ("2024-03-10 02:00:00", 1, 1710037800123456)


def test_rollup_averages_over_the_roots_of_both_writers(spark, scratch):
    for name, rate in (("one", "1"), ("two", "3")):
        write_lake(ticks(spark, [("BTC", rate, "2023-10-18T13:00:00Z")]), f"{scratch}/{name}")
    main(["rollup", "--lake", f"{scratch}/one", "--also", f"{scratch}/two", "--tables", f"{scratch}/tables", "--now", "2023-10-19 00:00:00"])
    stored = FolderTable(spark, f"{scratch}/tables/hour_stats", STORED_STATS)
    assert [r.average_rate for r in stored.read().collect()] == [2.0]
