"""One-hour tumbling-window statistics over a stream of ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratestream import DEFAULT_TZ
from ratestream.functions.clock import local_ntz
from ratestream.operators.stats import rate_aggregates
from ratestream.functions.rates import float_rate


def hourly_stats_stream(ticks: DataFrame, tz: str = DEFAULT_TZ, grace: str | None = "10 minutes", time_col: str = "ts") -> DataFrame:
    """Rate statistics per currency and one-hour window of event time.

    The watermark trails the greatest event time by ``grace``; in append mode
    a window is emitted once, when the watermark passes its end, and never
    revised. Ticks arriving after that are dropped by the state store, which
    is what bounds its size. Windows are UTC hours, so the repeated autumn
    local hour gives two windows; ``hour_start`` is the local wall clock of
    each window's start. With ``grace=None`` the input already carries its
    watermark, set upstream: on topic records before they are exploded, so
    that every record received advances it.
    """
    timed = ticks.where(F.col(time_col).isNotNull())
    if grace is not None:
        timed = timed.withWatermark(time_col, grace)
    typed = timed.select(time_col, "currency", float_rate(F.col("rate")).alias("_rate"))
    grouped = typed.groupBy(F.window(F.col(time_col), "1 hour").alias("window"), "currency")
    stats = grouped.agg(*rate_aggregates(F.col("_rate")))
    return stats.select(
        F.col("window.start").alias("window_start"),
        local_ntz(F.col("window.start"), tz).alias("hour_start"),
        "currency",
        "average_rate",
        "min_rate",
        "max_rate",
    )
