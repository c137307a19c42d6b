"""Physical plan shape of the reports: shuffles, pushdown and no Python in the hot path."""

import os

import pytest

from ratestream.plans import feed_reports, lake_reports, ledger_reports, line_reports, topic_reports


def plan_text(df):
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def final_plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = [
    lake_reports.hourly_rate_stats,
    lake_reports.rate_stats,
    lake_reports.hourly_close_rates,
    lake_reports.typed_ticks,
    lake_reports.late_ticks,
    lake_reports.currency_hour_gaps,
    lake_reports.conform_raw_ticks,
    lake_reports.stats_reconciliation,
    ledger_reports.incremental_rollup,
    ledger_reports.closed_hours,
    topic_reports.snapshot_to_ticks,
    topic_reports.messages_to_hourly_stats,
    topic_reports.replayed_messages,
    feed_reports.classify_feed_bodies,
    feed_reports.feed_to_ticks,
    line_reports.parse_tick_lines,
]


@pytest.mark.parametrize("report", REPORTS, ids=[r.__name__ for r in REPORTS])
def test_no_python_evaluation(spark, data_dir, report):
    text = plan_text(report(spark, os.path.join(data_dir, "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


def test_hourly_stats_is_one_shuffle_between_partial_and_final(spark, data_dir):
    text = plan_text(lake_reports.hourly_rate_stats(spark, os.path.join(data_dir, "sf0.001")))
    assert text.count("Exchange hashpartitioning") == 1
    assert text.count("HashAggregate") == 2
    assert "ReadSchema: struct<currency:string,rate:string,year:int,month:int,day:int,hour:int>" in text


def test_rollup_pushes_the_hour_bound_to_the_scan(spark, data_dir):
    text = plan_text(ledger_reports.incremental_rollup(spark, os.path.join(data_dir, "sf0.001")))
    pushed = text.split("PushedFilters: [")[1].split("]")[0]
    assert "GreaterThanOrEqual(year" in pushed and "LessThanOrEqual(year" in pushed
    assert "ts:timestamp" not in text.split("ReadSchema: ")[1].split("\n")[0]


def test_close_rates_aggregate_partially_before_the_shuffle(spark, data_dir):
    text = plan_text(lake_reports.hourly_close_rates(spark, os.path.join(data_dir, "sf0.001")))
    assert "partial_max" in text
    assert text.count("Exchange hashpartitioning") == 1


def test_replay_detection_shuffles_digests_not_payloads(spark, data_dir):
    text = plan_text(topic_reports.replayed_messages(spark, os.path.join(data_dir, "sf0.001")))
    assert "partial_min" in text
    for exchange in [line for line in text.splitlines() if "Exchange hashpartitioning" in line]:
        assert "value" not in exchange
