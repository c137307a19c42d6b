"""Jobs that keep tables up to date: newest rates, both writers' statistics, the SQL statistics table, conversions."""

import datetime as dt
import math
import os
import random
from collections import Counter

import pytest

from ratestream.functions.payloads import extract_rates, parse_snapshot
from ratestream.operators.conversion import in_dollars
from ratestream.operators.market import correlations, hourly_summaries, period_percentiles, worst_falls
from ratestream.operators.messages import classify_feed_bodies
from ratestream.plans import market_reports, streams
from ratestream.plans.rollup import rollup_to_sql
from ratestream.schemas import LATEST_RATE, LEDGER, RAW_TABLE, REFUSED_STATS, SQL_STATS, STORED_STATS, TICK_LINE, TOPIC_RECORD
from ratestream.sinks.lake import write_lake
from ratestream.sinks.tables import FolderTable
from ratestream.sources.lake import hour_folders, read_lake
from ratestream.sources.topic import read_drop_folder, topic_archive_stream
from ratestream.streaming.ingest import ingest_raw_ticks, lake_writer, run_window_stream
from ratestream.streaming.latest import keep_latest_rates
from ratestream.streaming.watch import first_sent, rate_moves, ticks_sent_once
from tests.helpers import hour, lake_rows, ticks, utc
from tests.oracle import assert_matches


def record(value, minute, partition, offset):
    return None, bytearray(value.encode()), "rates", partition, offset, utc("2023-06-18T13:00:00Z") + dt.timedelta(minutes=minute), 0


@pytest.mark.parametrize("text", ['{"a":"1"}] {"b":"2"}', '{"a":"1"} x', '{"a":"1"},{"b":"2"}', "{'a':'1'}", '[{"a":"1"}]', '{"a":"1"', "", '{"a":1}]}'])
def test_text_that_is_not_one_json_object_has_no_rates(spark, text):
    row = spark.createDataFrame([(1, utc("2023-06-18T13:00:00Z"), 200, text)], "poll_id long, requested_at timestamp, status int, body string")
    assert row.select(parse_snapshot(row["body"]).alias("r")).first().r is None
    assert row.select(extract_rates(row["body"]).alias("r")).first().r is None
    assert classify_feed_bodies(row).first().kind == "invalid"


def test_newest_rates_do_not_depend_on_order_or_batches(spark, scratch):
    rng = random.Random(4)
    rates = ["1.5", "2", "nan", "junk", "7e1", " 3 "]
    records = [record("{" + ",".join(f'"{c}":"{rng.choice(rates)}"' for c in rng.choices("ABCD", k=3)) + "}", rng.randint(0, 5), rng.randint(0, 1), i) for i in range(60)]
    results = []
    for run, batches in enumerate([1, 7]):
        rng.shuffle(records)
        table = FolderTable(spark, f"{scratch}/latest-{run}", LATEST_RATE)
        for batch in range(batches):
            spark.createDataFrame(records[batch::batches], TOPIC_RECORD).coalesce(1).write.mode("append").parquet(f"{scratch}/topic-{run}")
            # Each round restarts the stream where the last one stopped.
            stream = topic_archive_stream(spark, f"{scratch}/topic-{run}")
            keep_latest_rates(stream, table, f"{scratch}/checkpoint-{run}").awaitTermination()
            rows = table.read().collect()
            assert len(rows) == len({r.currency for r in rows})
        assert len(os.listdir(f"{scratch}/latest-{run}")) <= 2
        results.append({r.currency: (str(r.rate), r.updated_at, r.partition, r.offset) for r in rows})
    assert results[0] == results[1] and set(results[0]) == set("ABCD")


def test_newest_rates_equal_their_statement(spark, data_dir):
    assert_matches(streams.latest_rates(spark, f"{data_dir}/odd"), f"{data_dir}/odd", streams.LATEST_RATES_SQL)


def test_both_writers_are_landed_and_rolled_up_once(spark, scratch):
    spark.createDataFrame([record('{"EUR":"1","ILS":"4"}', 0, 0, 0)], TOPIC_RECORD).write.parquet(f"{scratch}/topic")
    line = lambda value, n: ("f.txt", utc("2023-06-18T13:30:00Z"), n, value)
    spark.createDataFrame([line("EUR,3,2023-06-11 13:00:00", 1), line("no tick", 2)], TICK_LINE).write.parquet(f"{scratch}/lines")
    ledger, stats = FolderTable(spark, f"{scratch}/ledger", LEDGER), FolderTable(spark, f"{scratch}/stats", STORED_STATS, id_column="id")

    def run():
        lines = spark.readStream.schema(TICK_LINE).parquet(f"{scratch}/lines")
        return streams.land_and_roll_up(topic_archive_stream(spark, f"{scratch}/topic"), lines, f"{scratch}/job", ledger, stats, "2023-06-18 20:00:00")

    assert {tuple(r)[1:] for r in run().collect()} == {("EUR", 2.0, 1.0, 3.0), ("ILS", 4.0, 4.0, 4.0)}
    assert run().count() == 0 and stats.read().count() == 2
    assert [r[0] for r in ledger.read().collect()] == [hour("2023-06-18 17:00:00")]
    assert [r.value for r in spark.read.json(f"{scratch}/job/quarantine").collect()] == ["no tick"]


def test_the_topic_lands_without_retries(spark, data_dir):
    landed = streams.land_topic_once(spark, f"{data_dir}/odd").drop("rate")
    assert_matches(landed, f"{data_dir}/odd", streams.LAND_TOPIC_ONCE_SQL)


def test_alerts_and_retries_are_remembered_over_a_restart(spark, scratch):
    rates = [100, 101, 102.1, 103, 99, 99, 97.1, 97, 200, "junk", 199]
    records = [record(f'{{"EUR":"{r}","EUR":"1"}}', 7 * i, 0, i) for i, r in enumerate(rates)]
    base, want = 100.0, []
    for i, rate in enumerate(rates):
        rate = 1.0 if rate == "junk" else float(rate)
        if abs(rate / base - 1) >= 0.02:
            want.append((i, round(rate, 3), round(base, 3)))
            base = rate
    for part in (records[:4], records[4:7], records[7:]):
        spark.createDataFrame([*part, *part[:1]], TOPIC_RECORD).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        for name, rows in (("alerts", rate_moves(topic_archive_stream(spark, f"{scratch}/topic"))), ("sent", first_sent(topic_archive_stream(spark, f"{scratch}/topic")))):
            run_window_stream(rows, f"{scratch}/{name}", f"{scratch}/{name}-check").awaitTermination()
    alerts = spark.read.parquet(f"{scratch}/alerts").collect()
    assert sorted((r.offset, round(r.rate, 3), round(r.base_rate, 3)) for r in alerts) == want
    # The second 99 came seven minutes after the first.
    assert sorted(r.offset for r in spark.read.parquet(f"{scratch}/sent").collect()) == [i for i in range(11) if i != 5]


def test_a_batch_adds_few_files_to_an_hour(spark, scratch):
    records = [record(f'{{"EUR":"{i}"}}', i, 0, i) for i in range(120)]
    spark.createDataFrame(records, TOPIC_RECORD).coalesce(1).write.parquet(f"{scratch}/topic")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "12")
    try:
        ticks_once = ticks_sent_once(topic_archive_stream(spark, f"{scratch}/topic"))
        lake_writer(ticks_once, f"{scratch}/lake", f"{scratch}/check", "json", None).start().awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    files = [sum(name.endswith(".json") for name in names) for path, _, names in os.walk(f"{scratch}/lake") if "hour=" in path]
    assert len(files) == 2 and max(files) <= 2
    assert sorted(int(r.rate) for r in read_lake(spark, f"{scratch}/lake").collect()) == list(range(120))


def test_many_landing_folders_are_listed_in_few_tasks(spark, scratch):
    for i in range(60):
        os.makedirs(f"{scratch}/landing/{i}")
        with open(f"{scratch}/landing/{i}/ticks.csv", "w") as file:
            file.write(f"EUR,{i},2023-06-18 13:00:00")
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", "10000")
    spark.sparkContext.setJobGroup("listing", "list the landing folder")
    lines = read_drop_folder(spark, f"{scratch}/landing/*", stream=True)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert stages and all(tracker.getStageInfo(s).numTasks <= 4 * spark.sparkContext.defaultParallelism for s in stages)
    run_window_stream(lines, f"{scratch}/out", f"{scratch}/check").awaitTermination()
    assert spark.read.parquet(f"{scratch}/out").count() == 60


class Interrupted(FolderTable):
    """A table whose next append fails, before or after its rows were written."""

    fail = None

    def append(self, rows):
        if self.fail == "before":
            raise OSError("interrupted")
        super().append(rows)
        if self.fail == "after":
            raise OSError("interrupted")


@pytest.mark.parametrize("output", [0, 1, 2])
@pytest.mark.parametrize("when", ["before", "after"])
def test_a_repeated_run_completes_an_interrupted_one_without_duplicates(spark, scratch, output, when):
    rows = [("EUR", "1", None, 2023, 6, 18, 13), ("EUR", "2", None, 2023, 6, 18, 13), ("LONGERTHANTEN", "2", None, 2023, 6, 18, 13), (None, "1", None, 2023, 6, 18, 14), ("ILS", "junk", None, 2023, 6, 18, 15)]
    lake = lake_rows(spark, rows)
    schemas = [SQL_STATS, REFUSED_STATS, LEDGER]
    tables = [Interrupted(spark, f"{scratch}/{i}", schema, id_column="id" if i == 0 else None) for i, schema in enumerate(schemas)]
    run = lambda: rollup_to_sql(lake, tables[2], tables[0], tables[1], "2023-06-18 20:00:00")
    tables[output].fail = when
    with pytest.raises(OSError):
        run()
    tables[output].fail = None
    for _ in range(2):
        assert [(r.currency, r.ts, r.average_rate) for r in run().collect()] == [("EUR", hour("2023-06-18 13:00:00"), 1.5)]
        assert Counter(r.currency for r in tables[1].read().collect()) == {"LONGERTHANTEN": 1, None: 1, "ILS": 1}
        assert sorted(r[0].hour for r in tables[2].read().collect()) == [14, 15, 16]


def test_a_rewrite_that_was_cut_off_is_passed_over(spark, scratch):
    table = FolderTable(spark, f"{scratch}/t", LEDGER)
    os.makedirs(f"{scratch}/t/v=000001/_temporary")
    row = spark.createDataFrame([(hour("2023-06-18 13:00:00"),)], LEDGER)
    table.append(row)
    os.makedirs(f"{scratch}/t/v=000003/_temporary")
    table.replace(table.read().unionByName(row))
    assert table.read().count() == 2


def test_raw_rows_keep_their_ids_when_the_topic_is_read_again(spark, scratch):
    for i in range(2):
        spark.createDataFrame([record('{"EUR":"1","ILS":"4","EUR":"2"}', 0, p, i) for p in range(3)], TOPIC_RECORD).write.mode("append").parquet(f"{scratch}/topic")
        for run in ("a", "b")[: i + 1]:
            for query in ingest_raw_ticks(topic_archive_stream(spark, f"{scratch}/topic"), f"{scratch}/{run}", f"{scratch}/{run}-bad", f"{scratch}/{run}-check"):
                query.awaitTermination()
    first, second = ({(r.id, r.currency, r.rate) for r in spark.read.schema(RAW_TABLE).parquet(f"{scratch}/{run}").collect()} for run in ("a", "b"))
    assert first == second and len({i for i, _, _ in first}) == 18


def test_payments_take_the_latest_rate_before_them(spark):
    rng = random.Random(9)
    at = lambda minutes: utc("2023-06-18T00:00:00Z") + dt.timedelta(minutes=minutes)
    rates = [(rng.choice(["EUR", "ILS", None]), rng.choice(["1.5", "2", "4", "0", "-1", "nan", "x", None]), rng.choice([None, *range(0, 3000, 7)])) for _ in range(300)]
    paid = [(i, rng.choice(["EUR", "ILS", "XXX", None]), rng.choice([None, 1.0, 3.0]), rng.choice([None, *range(-60, 4000, 7)])) for i in range(400)]
    lake = ticks(spark, []).unionByName(spark.createDataFrame([(c, r, None if m is None else at(m)) for c, r, m in rates], "currency string, rate string, ts timestamp"))
    payments = spark.createDataFrame([(i, c, a, None if m is None else at(m), "x") for i, c, a, m in paid], "id int, currency string, amount double, paid_at timestamp, rate string")
    usable = [(c, m, float(r)) for c, r, m in rates if c and m is not None and r in ("1.5", "2", "4")]
    want = {}
    for i, c, a, m in paid:
        known = [(t, r) for code, t, r in usable if code == c and m is not None and t <= m]
        rate = max(known)[1] if known else None
        want[i] = (rate, a / rate if rate and a is not None else None)
    for hours in (1, 6, 1000):
        got = in_dollars(payments, lake, hours).collect()
        assert len(got) == len(paid) and {r.id: (r.rate, r.amount_usd) for r in got} == want


def test_a_range_of_hours_opens_only_its_own_folders(spark, scratch):
    rows = [("EUR", "1", "2023-10-01T10:00:00Z", 2023, month, day, h) for month in (9, 10) for day in (1, 2, 3) for h in (0, 13)]
    for layout in ("hive", "positional"):
        root = f"{scratch}/{layout}"
        write_lake(lake_rows(spark, rows), root, time_col=None, layout=layout)
        start, end = hour("2023-10-02 00:00:00"), hour("2023-10-03 00:00:01")
        names = [f.split(f"/{layout}/")[1] for f in hour_folders(spark, root, layout, start, end)]
        assert names == {"hive": ["year=2023/month=10/day=2", "year=2023/month=10/day=3/hour=0"], "positional": ["2023/10/2/0", "2023/10/2/13", "2023/10/3/0"]}[layout]
        got = {(r.month, r.day, r.hour) for r in read_lake(spark, root, layout=layout, from_hour=start, to_hour=end).collect()}
        assert got == {(10, 2, 0), (10, 2, 13), (10, 3, 0)}
        assert read_lake(spark, root, layout=layout, from_hour="2024-01-01 00:00:00").count() == 0
        assert read_lake(spark, root, layout=layout, to_hour="2023-09-02 00:00:00").count() == 2


@pytest.mark.parametrize("name", ["currency_correlations", "worst_falls", "hour_delivery_audit"])
def test_market_reports_equal_their_statements(spark, data_dir, name):
    folder = f"{data_dir}/odd"
    assert_matches(getattr(market_reports, name)(spark, folder), folder, getattr(market_reports, f"{name.upper()}_SQL"))


def test_market_reports_of_an_empty_lake_are_empty(spark):
    lake = lake_rows(spark, [])
    assert correlations(lake).count() == worst_falls(lake).count() == period_percentiles(hourly_summaries(lake)).count() == 0


def test_percentiles_from_summaries_are_within_one_percent_of_the_ranks(spark):
    rng = random.Random(2)
    rates = [round(rng.lognormvariate(0, 1), 4) for _ in range(30_000)]
    lake = lake_rows(spark, [("EUR", str(r), None, 2023, 10, 2 + i % 5, i % 24) for i, r in enumerate(rates)])
    rows = {r.period: r for r in period_percentiles(hourly_summaries(lake)).collect() if r.period != "day"}
    for row in rows.values():
        assert row.rates == len(rates) and min(rates) <= row.p05 <= row.p50 <= row.p95
        for p, value in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            less = sum(r < value and not math.isclose(r, value, rel_tol=1e-6) for r in rates)
            more = sum(r > value and not math.isclose(r, value, rel_tol=1e-6) for r in rates)
            assert less <= (p + 0.01) * len(rates) and more <= (1.01 - p) * len(rates)
