"""Days of a table replaced on their own, and statistics corrected by late files."""

import datetime as dt
import math
import os

from ratestream.plans.revisions import LATE_FILE_REVISIONS_SQL, SUMMARY, late_file_revisions, revisions, take_in_late_files
from ratestream.plans.rollup import backfill, backfill_days
from ratestream.schemas import STORED_STATS, TICK_LINE
from ratestream.sinks.days import DayTable
from ratestream.sinks.tables import FolderTable
from ratestream.sources.tables import read_table
from tests.oracle import assert_matches


def comparable(rows):
    return sorted(str([("nan" if isinstance(v, float) and math.isnan(v) else round(v, 6) if isinstance(v, float) else v) for v in row]) for row in rows)


def test_revisions_agree_with_sql(spark, data_dir):
    for name in ("odd", "sf0.001"):
        folder = os.path.join(data_dir, name)
        assert_matches(late_file_revisions(spark, folder), folder, LATE_FILE_REVISIONS_SQL)


def test_runs_keep_the_newest_revision_and_repeat_without_change(spark, data_dir, scratch):
    lines = read_table(spark, os.path.join(data_dir, "sf0.001"), "tick_lines")
    published = revisions(lines).collect()
    table = DayTable(spark, f"{scratch}/summaries", SUMMARY)
    newest = {}
    for run_at in sorted({row.run_at for row in published}):
        newest |= {(row.hour_start, row.currency): row for row in published if row.run_at == run_at}
        for _ in range(2):
            assert comparable(take_in_late_files(lines, table, run_at).collect()) == comparable(newest.values())
    empty = DayTable(spark, f"{scratch}/none", SUMMARY)
    assert take_in_late_files(lines.limit(0), empty, dt.datetime(2024, 1, 1)).count() == 0
    assert empty.taken_until() == dt.datetime(2024, 1, 1)


def test_backfill_writes_only_the_days_of_the_range(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    lake, stored = (read_table(spark, folder, name) for name in ("lake_ticks", "stored_hour_stats"))
    whole, by_day = FolderTable(spark, f"{scratch}/whole", STORED_STATS), DayTable(spark, f"{scratch}/days", STORED_STATS)
    whole.append(stored)
    by_day.replace_days(stored)
    before = by_day._list()[0]
    ends = dt.datetime(2023, 10, 25, 7), dt.datetime(2023, 10, 27)
    want = comparable(backfill(lake, whole, *ends).collect())
    for _ in range(2):
        assert comparable(backfill_days(lake, by_day, *ends).collect()) == want
    after = by_day._list()[0]
    assert {day for day in before.keys() | after.keys() if before.get(day) != after.get(day)} <= {"2023-10-25", "2023-10-26"}
    assert after.get("none") == before.get("none")
