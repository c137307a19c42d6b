import os

from pyspark.sql import functions as F

from ratestream.plans import maintenance
from ratestream.plans.maintenance import compact_lake, convert_lake
from ratestream.schemas import HOUR_KEYS
from ratestream.sinks.lake import write_lake
from ratestream.sources.lake import read_lake, read_lake_roots
from tests.helpers import lake_rows, ticks

F4 = [("EUR", "0.5", "2023-06-18T13:00:00.123456Z")]


def multiset(df):
    from collections import Counter

    return Counter(tuple(r) for r in df.select("currency", "rate", "ts", *HOUR_KEYS).collect())


def data_files(folder):
    return [f for f in os.listdir(folder) if not f.startswith(("_", "."))]


def test_hive_round_trip_keeps_microseconds_and_local_hour(spark, scratch):
    write_lake(ticks(spark, F4), scratch)
    assert os.path.isdir(f"{scratch}/year=2023/month=6/day=18/hour=16")
    row = read_lake(spark, scratch).first()
    assert (row.year, row.month, row.day, row.hour) == (2023, 6, 18, 16)
    assert spark.range(1).select(F.unix_micros(F.lit(row.ts))).first()[0] % 1_000_000 == 123456


def test_positional_layout_and_checkpoint_folder(spark, scratch):
    write_lake(ticks(spark, F4), scratch, layout="positional")
    assert data_files(f"{scratch}/2023/6/18/16")
    assert not [d for d in os.listdir(scratch) if d.startswith("_incoming")]
    os.makedirs(f"{scratch}/metadata/offsets")
    with open(f"{scratch}/metadata/offsets/0", "w") as fh:
        fh.write('{"currency":"X","rate":"1","ts":"2023-06-18T13:00:00.000000Z"}\n')
    os.makedirs(f"{scratch}/2023/6/18/17")
    open(f"{scratch}/2023/6/18/17/empty.json", "w").close()
    got = read_lake(spark, scratch, layout="positional").collect()
    assert [(r.currency, r.year, r.month, r.day, r.hour) for r in got] == [("EUR", 2023, 6, 18, 16)]


def test_missing_empty_and_blank_hours_give_no_rows(spark, scratch):
    write_lake(ticks(spark, F4), scratch)
    os.makedirs(f"{scratch}/year=2023/month=6/day=18/hour=18")
    os.makedirs(f"{scratch}/year=2023/month=6/day=18/hour=19")
    open(f"{scratch}/year=2023/month=6/day=18/hour=19/part-empty.json", "w").close()
    assert read_lake(spark, scratch, from_hour="2023-06-18 17:00:00", to_hour="2023-06-18 20:00:00").count() == 0
    assert read_lake(spark, scratch, from_hour="2023-06-18 16:00:00", to_hour="2023-06-18 17:00:00").count() == 1
    assert read_lake(spark, f"{scratch}/nothing-here", layout="positional").count() == 0


def test_hour_range_is_a_partition_filter(spark, scratch):
    write_lake(ticks(spark, F4 + [("EUR", "1", "2023-06-19T13:00:00Z")]), scratch)
    df = read_lake(spark, scratch, from_hour="2023-06-18 00:00:00", to_hour="2023-06-19 00:00:00")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    partition_filters = plan.split("PartitionFilters: [")[1].split("], ")[0]
    assert "try_make_timestamp_ntz" in partition_filters
    assert "ReadSchema: struct<currency:string,rate:string,ts:timestamp>" in plan
    assert df.count() == 1


def test_event_time_filing_skips_null_times_and_doubles_on_repeat(spark, scratch):
    rows = ticks(spark, [("EUR", "1", "2023-10-28T22:30:00Z"), ("EUR", "2", "2023-10-28T23:30:00Z"), ("EUR", "3", None)])
    write_lake(rows, scratch)
    write_lake(rows, scratch)
    got = read_lake(spark, scratch).collect()
    assert len(got) == 4
    assert {(r.year, r.month, r.day, r.hour) for r in got} == {(2023, 10, 29, 1)}


def test_union_of_roots_written_by_different_writers(spark, scratch):
    a, b = f"{scratch}/a", f"{scratch}/b"
    write_lake(ticks(spark, F4), a)
    write_lake(ticks(spark, [("ILS", "3.5", "2023-06-18T14:00:00Z")]), b, layout="positional")
    got = read_lake_roots(spark, [(a, "json", "hive"), (b, "json", "positional")])
    assert sorted(r.currency for r in got.collect()) == ["EUR", "ILS"]


def test_keys_carried_by_rows_are_kept(spark, scratch):
    # A late row filed under an hour its own time does not name.
    late = lake_rows(spark, [("EUR", "1", "2023-06-15T10:00:00Z", 2023, 6, 18, 16)])
    write_lake(late, scratch, time_col=None, layout="positional")
    row = read_lake(spark, scratch, layout="positional").first()
    assert (row.day, row.hour) == (18, 16)


def test_compaction_keeps_rows_and_bounds_files(spark, scratch):
    rows = [("EUR", str(i), f"2023-06-18T{10 + i % 3:02d}:{i % 60:02d}:00.{i:06d}Z") for i in range(60)] + [("EUR", None, "2023-06-18T10:00:00Z")] * 2
    src = f"{scratch}/src"
    write_lake(ticks(spark, rows).repartition(6), src, clustered=False)
    assert max(len(data_files(os.path.join(dp))) for dp, _, fs in os.walk(src) if "hour=" in dp) > 1
    out = compact_lake(spark, src, f"{scratch}/dst", max_files=1)
    assert multiset(out) == multiset(read_lake(spark, src))
    for dp, _, _ in os.walk(f"{scratch}/dst"):
        if os.path.basename(dp).startswith("hour="):
            assert len(data_files(dp)) <= 1


def test_compaction_takes_more_tasks_for_a_larger_lake(spark, scratch, monkeypatch):
    write_lake(ticks(spark, [("EUR", str(i), f"2023-06-{1 + i % 20:02d}T{i % 24:02d}:00:00Z") for i in range(240)]), f"{scratch}/src")
    monkeypatch.setattr(maintenance, "TASK_BYTES", 400)
    out = compact_lake(spark, f"{scratch}/src", f"{scratch}/dst")
    assert multiset(out) == multiset(read_lake(spark, f"{scratch}/src"))
    tasks = {name[:10] for _, _, names in os.walk(f"{scratch}/dst") for name in names if name.startswith("part-")}
    assert len(tasks) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_convert_to_parquet_keeps_rows(spark, scratch):
    rows = [("EUR", "0.5", "2023-06-18T13:00:00.123456Z"), (None, None, None), ("EUR", "0.5", "2023-06-18T13:00:00.123456Z")]
    src = f"{scratch}/src"
    lake = lake_rows(spark, [(c, r, t, 2023, 6, 18, 16) for c, r, t in rows])
    write_lake(lake, src, time_col=None)
    out = convert_lake(spark, src, f"{scratch}/pq")
    assert multiset(out) == multiset(read_lake(spark, src))
    assert any(f.endswith(".parquet") for f in data_files(f"{scratch}/pq/year=2023/month=6/day=18/hour=16"))


def test_clustered_load_splits_a_hot_hour_and_keeps_cold_hours_whole(spark, scratch):
    hot = [("BTC", str(i), f"2023-06-18T13:{i % 60:02d}:{i % 60:02d}.{i:06d}Z") for i in range(4000)]
    cold = [("EUR", "1", f"2023-06-18T{h:02d}:30:00Z") for h in range(14, 20)]
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        write_lake(ticks(spark, hot + cold).repartition(8), scratch)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    hot_files = data_files(f"{scratch}/year=2023/month=6/day=18/hour=16")
    assert len(hot_files) > 1
    for h in range(17, 23):
        assert len(data_files(f"{scratch}/year=2023/month=6/day=18/hour={h}")) == 1
    assert read_lake(spark, scratch).count() == len(hot) + len(cold)


def test_lake_files_with_millisecond_or_no_fraction_read_whole(spark, scratch):
    folder = f"{scratch}/2023/6/18/16"
    os.makedirs(folder)
    with open(f"{folder}/part-0.json", "w") as fh:
        fh.write('{"currency":"EUR","rate":"0.5","ts":"2023-06-18T13:00:00.000Z"}\n')
        fh.write('{"currency":"EUR","rate":"0.6","ts":"2023-06-18T13:00:01Z"}\n')
        fh.write('{"currency":"EUR","rate":"0.7","ts":"2023-06-18T16:00:02.5+03:00"}\n')
        fh.write('{"currency":"EUR","rate":0.8}\n')
    rows = read_lake(spark, scratch, layout="positional").orderBy("rate").collect()
    micros = [spark.range(1).select(F.unix_micros(F.lit(r.ts))).first()[0] if r.ts else None for r in rows]
    base = 1687093200 * 1_000_000
    assert micros == [base, base + 1_000_000, base + 2_500_000, None]
    assert [r.rate for r in rows] == ["0.5", "0.6", "0.7", "0.8"]
    assert {(r.year, r.month, r.day, r.hour) for r in rows} == {(2023, 6, 18, 16)}
