"""Forecasts of the next hours' rates, with ranges taken from each currency's own recent changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratestream.functions.clock import hours_between, ntz
from ratestream.operators.market import hourly_levels
from ratestream.sources.lake import hour_range_filter

HISTORY = 168  # hours that a forecast looks back on
LEAST = 100  # of these must have a level; then two of them lie any 1 to 24 hours apart
AHEAD = 24


def forecasts(lake: DataFrame, now: dt.datetime, days: int = 7, share: float = 0.8) -> DataFrame:
    """Each currency's rate in the next 24 hours, as forecast now and at this time on the ``days`` days before.

    The forecast is the last known level. For an hour n hours ahead, the range
    is as wide as ``share`` of the changes over n hours in the week before
    were great. Only hours before ``made_at`` count, so the older forecasts
    can be held against what came. Currencies with too few hours get none.
    """
    now = now.replace(minute=0, second=0, microsecond=0)
    levels = hourly_levels(lake.where(hour_range_filter(now - dt.timedelta(days=days, hours=HISTORY), now)))
    made_at = F.explode(F.array(*(ntz(now - dt.timedelta(days=day)) for day in range(days + 1))))
    age = lambda hour: hours_between(F.col(hour), F.col("made_at"))
    later_by = lambda hour, hours: hour + F.make_dt_interval(hours=hours.cast("int"))

    known = levels.withColumn("made_at", made_at).where(age("hour_start").between(1, HISTORY))
    last = known.groupBy("made_at", "currency").agg(F.max_by("level", "hour_start").alias("forecast"), F.count("*").alias("hours"))

    steps = levels.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(AHEAD))))
    earlier = steps.select("currency", "step", F.col("hour_start").alias("since"), F.col("level").alias("before"), later_by(F.col("hour_start"), F.col("step")).alias("hour_start"))
    changes = earlier.join(levels, ["currency", "hour_start"]).withColumn("change", F.abs(F.log(F.col("level") / F.col("before"))))
    changes = changes.withColumn("made_at", made_at).where((age("hour_start") >= 1) & (age("since") <= HISTORY))
    widths = changes.groupBy("made_at", "currency", "step").agg(F.percentile("change", share).alias("width"))

    hour = later_by(F.col("made_at"), F.col("step") - 1)
    return last.where(F.col("hours") >= LEAST).join(widths, ["made_at", "currency"]).select(
        "made_at", "currency", hour.alias("hour_start"), "forecast",
        (F.col("forecast") * F.exp(-F.col("width"))).alias("low"), (F.col("forecast") * F.exp("width")).alias("high"),
    )
