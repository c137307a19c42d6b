"""Each report against the DuckDB statement beside it, on the smallest tables and on the odd copy."""

import os

import pytest

from ratestream.plans import feed_reports, lake_reports, ledger_reports, line_reports, topic_reports
from tests.oracle import assert_matches

CASES = [
    (lake_reports.hourly_rate_stats, lake_reports.HOURLY_RATE_STATS_SQL),
    (lake_reports.rate_stats, lake_reports.RATE_STATS_SQL),
    (lake_reports.hourly_close_rates, lake_reports.HOURLY_CLOSE_RATES_SQL),
    (lake_reports.typed_ticks, lake_reports.TYPED_TICKS_SQL),
    (lake_reports.unparseable_rates, lake_reports.UNPARSEABLE_RATES_SQL),
    (lake_reports.late_ticks, lake_reports.LATE_TICKS_SQL),
    (lake_reports.distinct_lake_ticks, lake_reports.DISTINCT_LAKE_TICKS_SQL),
    (lake_reports.currency_hour_gaps, lake_reports.CURRENCY_HOUR_GAPS_SQL),
    (lake_reports.empty_lake_hours, lake_reports.EMPTY_LAKE_HOURS_SQL),
    (lake_reports.hour_keys, lake_reports.HOUR_KEYS_SQL),
    (lake_reports.local_hour_label, lake_reports.LOCAL_HOUR_LABEL_SQL),
    (lake_reports.initial_mark, lake_reports.INITIAL_MARK_SQL),
    (lake_reports.write_lake, lake_reports.WRITE_LAKE_SQL),
    (ledger_reports.ledger_mark, ledger_reports.LEDGER_MARK_SQL),
    (ledger_reports.pending_hours, ledger_reports.PENDING_HOURS_SQL),
    (ledger_reports.closed_hours, ledger_reports.CLOSED_HOURS_SQL),
    (ledger_reports.hour_coverage, ledger_reports.HOUR_COVERAGE_SQL),
    (ledger_reports.advance_ledger, ledger_reports.ADVANCE_LEDGER_SQL),
    (ledger_reports.incremental_rollup, ledger_reports.INCREMENTAL_ROLLUP_SQL),
    (ledger_reports.skipped_hours, ledger_reports.SKIPPED_HOURS_SQL),
    (ledger_reports.unrecorded_stored_hours, ledger_reports.UNRECORDED_STORED_HOURS_SQL),
    (topic_reports.topic_records, topic_reports.TOPIC_RECORDS_SQL),
    (topic_reports.replayed_messages, topic_reports.REPLAYED_MESSAGES_SQL),
    (topic_reports.messages_to_hourly_stats, topic_reports.MESSAGES_TO_HOURLY_STATS_SQL),
    (feed_reports.classify_feed_bodies, feed_reports.CLASSIFY_FEED_BODIES_SQL),
    (feed_reports.spot_quotes_to_ticks, feed_reports.SPOT_QUOTES_TO_TICKS_SQL),
    (feed_reports.extract_spot, feed_reports.EXTRACT_SPOT_SQL),
    (feed_reports.feed_to_ticks, feed_reports.FEED_TO_TICKS_SQL),
    (topic_reports.bad_messages, topic_reports.BAD_MESSAGES_SQL),
    (lake_reports.hourly_ohlc, lake_reports.HOURLY_OHLC_SQL),
    (lake_reports.daily_rate_stats, lake_reports.DAILY_RATE_STATS_SQL),
    (lake_reports.stats_reconciliation, lake_reports.STATS_RECONCILIATION_SQL),
    (line_reports.parse_tick_lines, line_reports.PARSE_TICK_LINES_SQL),
    (line_reports.tick_line_rejects, line_reports.TICK_LINE_REJECTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_its_statement(spark, data_dir, scale, report, sql):
    folder = os.path.join(data_dir, scale)
    assert_matches(report(spark, folder), folder, sql)
