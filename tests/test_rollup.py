import datetime as dt

import pytest
from pyspark.sql import functions as F

from ratestream.operators import ledger
from ratestream.plans.rollup import append_once, backfill, catch_up, dedupe_table, incremental_rollup, rollup_run
from ratestream.schemas import HOUR_STATS, LEDGER, STORED_STATS
from ratestream.sinks.tables import FolderTable
from tests.helpers import hour, lake, ntz_rows, rounded

# Ticks of a roll-up at local 20:15 with the mark at 16:00 (local time is UTC+3 in June).
F6_TICKS = [
    ("EUR", "9", "2023-06-18T12:59:59Z"),
    ("EUR", "0.5", "2023-06-18T13:00:00Z"),
    ("EUR", "1.0", "2023-06-18T13:30:00Z"),
    ("EUR", "0.75", "2023-06-18T13:59:59.999Z"),
    ("ILS", "3.5", "2023-06-18T13:10:00Z"),
    ("ILS", "abc", "2023-06-18T13:20:00Z"),
    ("XXX", "abc", "2023-06-18T13:40:00Z"),
    ("EUR", "0.25", "2023-06-18T15:05:00Z"),
    ("EUR", "2", "2023-06-18T17:10:00Z"),
]
F6_EXPECTED = [
    (hour("2023-06-18 16:00:00"), "EUR", 0.75, 0.5, 1.0),
    (hour("2023-06-18 16:00:00"), "ILS", 3.5, 3.5, 3.5),
    (hour("2023-06-18 16:00:00"), "XXX", None, None, None),
    (hour("2023-06-18 18:00:00"), "EUR", 0.25, 0.25, 0.25),
]
NOW = "2023-06-18 20:15:00"


def tables(spark, scratch, marks):
    ledger_table = FolderTable(spark, f"{scratch}/ledger", LEDGER)
    if marks:
        ledger_table.append(ntz_rows(spark, [hour(m) if m else None for m in marks]))
    stats_table = FolderTable(spark, f"{scratch}/stats", STORED_STATS, id_column="id")
    return ledger_table, stats_table


@pytest.mark.parametrize(
    "marks,mark,pending",
    [
        (["2023-06-18 16:00:00"], "2023-06-18 16:00:00", [16, 17, 18, 19]),
        (["2023-06-18 18:45:00", "2023-06-18 16:00:00", "2023-06-18 16:00:00"], "2023-06-18 18:00:00", [18, 19]),
        (["2023-06-18 20:00:00"], "2023-06-18 20:00:00", []),
        (["2023-06-18 21:00:00"], "2023-06-18 21:00:00", []),
        (["2023-06-18 17:00:00", None], "2023-06-18 17:00:00", [17, 18, 19]),
    ],
)
def test_ledger_mark_and_pending_hours(spark, marks, mark, pending):
    log = ntz_rows(spark, [hour(m) if m else None for m in marks])
    assert ledger.ledger_mark(log).first()["mark"] == hour(mark)
    hours = ledger.pending_hours(spark, ledger.ledger_mark(log).first()["mark"], hour(NOW))
    assert sorted(r.hour_start.hour for r in hours.collect()) == pending


def test_empty_ledger_falls_back_to_start_then_lake(spark):
    log = spark.createDataFrame([], LEDGER)
    assert ledger.ledger_mark(log).first()["mark"] is None
    ticks = lake(spark, F6_TICKS)
    assert ledger.resolve_mark(log, ticks, "2023-06-18 17:20:00") == hour("2023-06-18 17:00:00")
    assert ledger.resolve_mark(log, ticks) == hour("2023-06-18 15:00:00")
    assert ledger.seed_mark(log, ticks).first()[0] == hour("2023-06-18 15:00:00")
    assert ledger.seed_mark(ntz_rows(spark, [hour("2023-06-18 16:00:00")]), ticks).count() == 0
    empty_lake = lake(spark, [])
    assert ledger.seed_mark(log, empty_lake).count() == 0


def test_pending_hours_cross_the_repeated_autumn_hour_once(spark):
    hours = ledger.pending_hours(spark, hour("2023-10-29 00:00:00"), hour("2023-10-29 04:00:00"))
    assert [r.hour_start.hour for r in hours.orderBy("hour_start").collect()] == [0, 1, 2, 3]


def test_incremental_rollup_end_to_end(spark):
    log = ntz_rows(spark, [hour("2023-06-18 16:00:00")])
    stats = incremental_rollup(lake(spark, F6_TICKS), log, NOW)
    assert rounded(stats) == rounded(spark.createDataFrame(F6_EXPECTED, HOUR_STATS))


def test_rollup_run_appends_stats_then_ledger_and_is_repeatable(spark, scratch):
    ledger_table, stats_table = tables(spark, scratch, ["2023-06-18 16:00:00"])
    ticks = lake(spark, F6_TICKS)
    appended, marks = rollup_run(spark, ticks, ledger_table, stats_table, NOW)
    assert rounded(appended) == rounded(spark.createDataFrame(F6_EXPECTED, HOUR_STATS))
    assert sorted(r[0] for r in marks.collect()) == [hour("2023-06-18 17:00:00"), hour("2023-06-18 19:00:00")]
    assert stats_table.read().count() == 4
    assert stats_table.read().select("id").distinct().count() == 4
    # The mark is now 19:00: hour 17 is skipped for good, hour 19 is tried again.
    again, marks2 = rollup_run(spark, ticks, ledger_table, stats_table, NOW)
    assert again.count() == 0 and marks2.count() == 0
    assert stats_table.read().count() == 4


def test_crash_between_stats_and_ledger_leaves_no_duplicate(spark, scratch):
    ledger_table, stats_table = tables(spark, scratch, ["2023-06-18 16:00:00"])
    ticks = lake(spark, F6_TICKS)
    # The statistics reached the table, the ledger write never happened.
    append_once(incremental_rollup(ticks, ledger_table.read(), NOW), stats_table)
    appended, marks = rollup_run(spark, ticks, ledger_table, stats_table, NOW)
    assert appended.count() == 0
    assert marks.count() == 2
    assert stats_table.read().groupBy("hour_start", "currency").count().where("count > 1").count() == 0


def test_catch_up_in_steps_equals_one_run(spark, scratch):
    rows = [("EUR", str(1 + i / 10), f"2023-06-{10 + i // 24:02d}T{i % 24:02d}:10:00Z") for i in range(0, 96) if i % 17 != 5]
    ticks = lake(spark, rows)
    one_ledger, one_stats = tables(spark, f"{scratch}/one", ["2023-06-10 03:00:00"])
    many_ledger, many_stats = tables(spark, f"{scratch}/many", ["2023-06-10 03:00:00"])
    final = "2023-06-13 20:30:00"
    single, _ = rollup_run(spark, ticks, one_ledger, one_stats, final)
    stepped = catch_up(spark, ticks, many_ledger, many_stats, final, step_hours=24)
    assert rounded(single) == rounded(stepped)
    assert sorted(r[0] for r in one_ledger.read().collect()) == sorted(r[0] for r in many_ledger.read().collect())


def test_rollup_of_consecutive_ranges_adds_up(spark):
    rows = [("EUR", str(i), f"2023-06-18T{i:02d}:05:00Z") for i in range(0, 20)]
    ticks = lake(spark, rows)
    a = incremental_rollup(ticks, ntz_rows(spark, [hour("2023-06-18 05:00:00")]), "2023-06-18 12:00:00")
    b = incremental_rollup(ticks, ntz_rows(spark, [hour("2023-06-18 12:00:00")]), "2023-06-18 20:00:00")
    ab = incremental_rollup(ticks, ntz_rows(spark, [hour("2023-06-18 05:00:00")]), "2023-06-18 20:00:00")
    assert rounded(a.unionByName(b)) == rounded(ab)


def test_nan_and_null_groups(spark):
    rows = [("EUR", "NaN", "2023-06-18T13:00:00Z"), ("EUR", "1", "2023-06-18T13:01:00Z"), (None, "2", "2023-06-18T13:02:00Z"), ("XXX", "x", "2023-06-18T13:03:00Z")]
    stats = {r.currency: r for r in incremental_rollup(lake(spark, rows), ntz_rows(spark, [hour("2023-06-18 16:00:00")]), NOW).collect()}
    import math

    assert math.isnan(stats["EUR"].average_rate) and math.isnan(stats["EUR"].max_rate) and stats["EUR"].min_rate == 1.0
    assert stats[None].average_rate == 2.0
    assert stats["XXX"].average_rate is None and stats["XXX"].min_rate is None


def test_backfill_replaces_only_the_range_and_is_idempotent(spark, scratch):
    ledger_table, stats_table = tables(spark, scratch, None)
    stored = spark.createDataFrame(
        [
            (1, None, "EUR", 1.0, 1.0, 1.0, hour("2023-06-01 00:00:00")),
            (2, hour("2023-06-18 16:00:00"), "EUR", 9.0, 9.0, 9.0, hour("2023-06-18 17:00:00")),
            (3, hour("2023-06-18 17:00:00"), "GBP", 5.0, 5.0, 5.0, hour("2023-06-18 18:00:00")),
            (4, hour("2023-06-18 19:00:00"), "EUR", 7.0, 7.0, 7.0, hour("2023-06-18 20:00:00")),
        ],
        STORED_STATS,
    )
    stats_table.append(stored)
    ticks = lake(spark, F6_TICKS)
    first = rounded(backfill(ticks, stats_table, "2023-06-18 16:00:00", "2023-06-18 19:00:00"))
    second = rounded(backfill(ticks, stats_table, "2023-06-18 16:00:00", "2023-06-18 19:00:00"))
    assert first == second
    keys = {(r[0], r[1]) for r in first}
    assert (None, "EUR") in keys and (hour("2023-06-18 19:00:00"), "EUR") in keys
    assert (hour("2023-06-18 17:00:00"), "GBP") not in keys
    assert (hour("2023-06-18 16:00:00"), "ILS") in keys
    assert ledger_table.read().count() == 0


def test_dedupe_keeps_least_id_and_legacy_rows(spark, scratch):
    _, stats_table = tables(spark, scratch, None)
    rows = [
        (5, hour("2023-06-18 16:00:00"), "EUR", 1.0, 1.0, 1.0, hour("2023-06-18 17:00:00")),
        (9, hour("2023-06-18 16:00:00"), "EUR", 1.0, 1.0, 1.0, hour("2023-06-18 18:00:00")),
        (7, hour("2023-06-18 16:00:00"), "eur", 1.0, 1.0, 1.0, hour("2023-06-18 17:00:00")),
        (1, None, "EUR", 2.0, 2.0, 2.0, hour("2023-06-01 00:00:00")),
        (2, None, "EUR", 2.0, 2.0, 2.0, hour("2023-06-01 00:00:00")),
    ]
    stats_table.append(spark.createDataFrame(rows, STORED_STATS))
    cleaned = dedupe_table(stats_table)
    assert sorted(r.id for r in cleaned.collect()) == [1, 2, 5, 7]
    assert sorted(r.id for r in stats_table.read().collect()) == [1, 2, 5, 7]


def test_folder_table_reads_only_committed_versions(spark, scratch):
    table = FolderTable(spark, f"{scratch}/t", LEDGER)
    assert table.read().count() == 0
    table.append(ntz_rows(spark, [hour("2023-06-18 16:00:00")]))
    table.replace(table.read().withColumn("insert_timestamp", F.timestamp_add("HOUR", F.lit(1), "insert_timestamp")))
    # A rewrite that never committed (no _SUCCESS) is not read.
    import os

    os.makedirs(f"{scratch}/t/v=000099", exist_ok=True)
    assert [r[0] for r in table.read().collect()] == [dt.datetime(2023, 6, 18, 17)]
