"""Market reports against their DuckDB statements, and cross rates on small snapshots made up for the test."""

import datetime as dt
import os

import pytest

from ratestream.operators.market import rebased_snapshots
from ratestream.plans import market_reports
from tests.oracle import assert_matches

CASES = [
    (market_reports.hourly_rate_series, market_reports.HOURLY_RATE_SERIES_SQL),
    (market_reports.daily_top_movers, market_reports.DAILY_TOP_MOVERS_SQL),
    (market_reports.suspect_ticks, market_reports.SUSPECT_TICKS_SQL),
    (market_reports.feed_outages, market_reports.FEED_OUTAGES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_its_statement(spark, data_dir, scale, report, sql):
    folder = os.path.join(data_dir, scale)
    assert_matches(report(spark, folder), folder, sql)


def test_cross_rates_need_one_usable_base_rate(spark):
    at = dt.datetime(2023, 11, 1)
    values = [
        b'{"ILS":"4","EUR":"1","XXX":"n/a"}',
        b'{"ILS":"4","ILS":"4","EUR":"1"}',
        b'{"ILS":"0","EUR":"1"}',
        b'{"EUR":"1"}',
        b"[]",
        None,
    ]
    records = spark.createDataFrame([(0, i, at, v) for i, v in enumerate(values)], "partition int, offset long, timestamp timestamp, value binary")
    rows = {(r.offset, r.currency): r.rate for r in rebased_snapshots(records).collect()}
    assert rows == {(0, "ILS"): 1.0, (0, "EUR"): 0.25, (0, "XXX"): None}


def test_cross_rates_of_the_topic(spark, data_dir):
    rows = market_reports.rebase_snapshots(spark, os.path.join(data_dir, "sf0.001"))
    bases = rows.where("currency = 'ILS'")
    assert bases.count() > 0
    assert bases.where("rate is null or rate <> 1").count() == 0
