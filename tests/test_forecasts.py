"""Forecasts against brute force on made-up rates, and their ranges against the rates that came."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratestream.operators.forecast import forecasts
from ratestream.operators.market import hourly_levels
from ratestream.plans import market_reports
from ratestream.schemas import LAKE_TICK

NOW = dt.datetime(2023, 11, 14, 2)


def test_forecasts_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    hours = [NOW + dt.timedelta(hours=h) for h in range(-200, 5)]
    rates = {("EUR", h): float(np.float32(rng.uniform(1, 2))) for h in hours if rng.random() < 0.8}
    rates |= {("GBP", h): 1.0 for h in hours[:130]}  # too few hours in the week before
    rows = [(c, repr(rate), h, h.year, h.month, h.day, h.hour) for (c, h), rate in rates.items()]
    rows += [("EUR", "junk", NOW, 2023, 11, 13, 1), (None, "1", NOW, 2023, 11, 13, 1)]
    got = {r.hour_start: r for r in forecasts(spark.createDataFrame(rows, LAKE_TICK), NOW, days=0).collect()}

    week = {h: rate for (c, h), rate in rates.items() if c == "EUR" and NOW - dt.timedelta(hours=168) <= h < NOW}
    assert sorted(got) == [NOW + dt.timedelta(hours=h) for h in range(24)]
    for step in range(1, 25):
        later = dt.timedelta(hours=step)
        width = np.quantile([abs(np.log(week[h + later] / week[h])) for h in week if h + later in week], 0.8)
        row = got[NOW + later - dt.timedelta(hours=1)]
        last = week[max(week)]
        assert (row.currency, row.made_at) == ("EUR", NOW)
        assert (row.forecast, row.low, row.high) == pytest.approx((last, last * np.exp(-width), last * np.exp(width)))


def test_ranges_hold_most_rates_that_came(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    levels = hourly_levels(spark.read.parquet(f"{folder}/lake_ticks.parquet"))
    came = market_reports.rate_forecasts(spark, folder).join(levels, ["currency", "hour_start"])
    rows, held = came.agg(F.count("*"), F.avg(F.col("level").between(F.col("low"), F.col("high")).cast("double"))).first()
    assert rows >= 1000 and 0.7 <= held <= 0.9


def test_no_ticks_no_forecasts(spark):
    assert forecasts(spark.createDataFrame([], LAKE_TICK), NOW).count() == 0
