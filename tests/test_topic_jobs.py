"""Jobs over the topic history and feed responses, checked by laws and by their batch counterparts."""

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from ratestream.operators.conform import conform_raw
from ratestream.plans import feed_reports, lake_reports, streams, topic_reports


def pairs(df):
    return Counter((r.currency, r.rate) for r in df.select("currency", "rate").collect())


def local_keys_match(df):
    local = F.convert_timezone(F.lit("UTC"), F.lit("Asia/Jerusalem"), F.timestamp_add("MICROSECOND", F.unix_micros("ts"), F.lit("1970-01-01").cast("timestamp_ntz")))
    wrong = df.where(
        (F.year(local) != F.col("year")) | (F.month(local) != F.col("month")) | (F.dayofmonth(local) != F.col("day")) | (F.hour(local) != F.col("hour"))
    )
    return wrong.count() == 0


def test_replay_is_repeatable_and_files_by_broker_time(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    first = topic_reports.replay_topic_to_lake(spark, folder)
    second = topic_reports.replay_topic_to_lake(spark, folder)
    cols = ["currency", "rate", "ts", "year", "month", "day", "hour"]
    assert Counter(tuple(r) for r in first.select(*cols).collect()) == Counter(tuple(r) for r in second.select(*cols).collect())
    assert pairs(first) == pairs(topic_reports.snapshot_to_ticks(spark, folder))
    assert local_keys_match(first)


def test_stamp_ingest_time_uses_one_instant(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    stamped = topic_reports.stamp_ingest_time(spark, folder)
    keys = stamped.select("ts", "year", "month", "day", "hour").distinct().collect()
    assert len(keys) == 1
    assert (keys[0].year, keys[0].month, keys[0].day, keys[0].hour) == (2023, 11, 1, 14)
    assert pairs(stamped) == pairs(topic_reports.snapshot_to_ticks(spark, folder))


def test_topic_stream_into_the_lake_equals_the_batch_explode(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    lake = streams.topic_to_lake(spark, folder)
    assert pairs(lake) == pairs(topic_reports.snapshot_to_ticks(spark, folder))
    latest = topic_reports.topic_records(spark, folder).agg(F.max("timestamp")).first()[0]
    assert lake.agg(F.min("ts")).first()[0] >= latest
    assert local_keys_match(lake)


def test_topic_stream_into_the_raw_table_keeps_accepted_entries(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    table = streams.topic_to_raw_table(spark, folder)
    entries = topic_reports.snapshot_to_ticks(spark, folder).select("currency", "rate", F.lit(None).cast("timestamp").alias("ts"))
    accepted = conform_raw(entries).where("accepted")
    want = Counter((r.currency, r.rate if r.rate == r.rate else "nan") for r in accepted.collect())
    got = Counter((r.currency, r.rate if r.rate == r.rate else "nan") for r in table.collect())
    assert got == want
    assert table.where("ts IS NULL").count() == 0


def test_feed_ticks_are_the_rates_entries(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    sizes = feed_reports.extract_rates(spark, folder).where("rates IS NOT NULL").select(F.sum(F.size("rates"))).first()[0]
    ticks = feed_reports.feed_to_ticks(spark, folder)
    assert ticks.count() == sizes
    polls = {r.poll_id: r.requested_at for r in spark.read.parquet(f"{folder}/feed_polls.parquet").collect()}
    assert all(polls[r.poll_id] == r.ts for r in ticks.select("poll_id", "ts").collect())


def test_raw_table_loads_keep_only_accepted_rows(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    loaded = lake_reports.lake_to_raw_table(spark, folder)
    marked = lake_reports.conform_raw_ticks(spark, folder)
    assert loaded.count() == marked.where("accepted").count()
    assert loaded.where("ts IS NULL").count() == 0
    spots = feed_reports.spot_quotes_to_raw_table(spark, folder)
    quotes = feed_reports.spot_quotes_to_ticks(spark, folder)
    assert spots.count() <= quotes.count()
    assert spots.where("length(currency) > 10 OR rate IS NULL").count() == 0


def test_closed_hours_and_marks_agree(spark, data_dir):
    from ratestream.plans import ledger_reports

    folder = os.path.join(data_dir, "sf0.001")
    hours = {r.hour_start for r in ledger_reports.closed_hours(spark, folder).select("hour_start").distinct().collect()}
    marks = {r.insert_timestamp for r in ledger_reports.advance_ledger(spark, folder).collect()}
    assert marks == {h + dt.timedelta(hours=1) for h in hours}
    covered = {r.hour_start for r in ledger_reports.hour_coverage(spark, folder).where("has_data").collect()}
    assert covered == hours
