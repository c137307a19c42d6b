"""Reading the market from stored rates: unbroken series, movers, outliers, cross rates, outages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ratestream.functions.clock import dir_hour, hours_between
from ratestream.functions.payloads import is_json_object, parse_snapshot
from ratestream.functions.rates import float_rate
from ratestream.operators.stats import hourly_stats
from ratestream.schemas import HOUR_KEYS

INFINITY = float("inf")


def finite(rate: Column) -> Column:
    """The rate where it is a finite number, else null."""
    return F.when(~F.isnan(rate) & (F.abs(rate) < INFINITY), rate)


def positive(rate: Column) -> Column:
    """The rate where it is finite and above 0, else null."""
    return F.when(rate > 0, finite(rate))


def median_levels(lake: DataFrame, by: list[Column]) -> DataFrame:
    """``level``, the median of the finite float rates above 0, and their number ``ticks``, per currency and ``by``.

    The median is exact. Its buffers count distinct rates and are merged on
    the map side, so repeated rates of a busy currency cost nothing extra.
    """
    typed = lake.where("currency is not null").select(*by, "currency", positive(float_rate(F.col("rate"))).alias("_rate"))
    keys = [c for c in typed.columns if c != "_rate"]
    return typed.where("_rate is not null").groupBy(*keys).agg(F.percentile("_rate", 0.5).alias("level"), F.count("*").alias("ticks"))


def hourly_series(lake: DataFrame) -> DataFrame:
    """Each currency's average rate for every hour from its first to its last, carried across gaps.

    ``carried_hours`` tells how old the average is. Currencies without any
    float rate give no rows.
    """
    known = hourly_stats(lake).where("currency is not null and average_rate is not null")
    following = F.lead("hour_start").over(Window.partitionBy("currency").orderBy("hour_start"))
    gap = F.coalesce(hours_between(F.col("hour_start"), following), F.lit(1)).cast("long")
    hours = known.withColumn("gap", gap).withColumn("carried_hours", F.explode(F.sequence(F.lit(0).cast("long"), F.col("gap") - 1)))
    hour = F.col("hour_start") + F.make_dt_interval(hours=F.col("carried_hours").cast("int"))
    return hours.select("currency", hour.alias("hour_start"), "average_rate", "carried_hours")


def top_movers(lake: DataFrame, k: int = 10, min_ticks: int = 5) -> DataFrame:
    """For each day, the ``k`` currencies whose median rate moved most against the day before.

    Days on which a currency has fewer than ``min_ticks`` usable rates are
    too thin to compare and are passed over.
    """
    levels = median_levels(lake, [F.make_date("year", "month", "day").alias("day")]).where(F.col("ticks") >= min_ticks)
    days = Window.partitionBy("currency").orderBy("day")
    before = F.when(F.lag("day").over(days) == F.date_sub("day", 1), F.lag("level").over(days))
    changes = levels.withColumn("change", F.col("level") / before - 1).where("change is not null")
    place = F.row_number().over(Window.partitionBy("day").orderBy(F.abs("change").desc(), "currency"))
    return changes.withColumn("place", place).where(F.col("place") <= k).select("day", "place", "currency", "level", "change")


def suspect_ticks(lake: DataFrame, factor: float = 2.0) -> DataFrame:
    """Ticks whose rate is not finite, or more than ``factor`` times off the currency's median of that day.

    A null currency is a group of its own; junk rates are not listed.
    """
    rated = lake.withColumn("_rate", float_rate(F.col("rate"))).where("_rate is not null")
    medians = rated.groupBy(*(F.col(c).alias(f"_{c}") for c in ("year", "month", "day", "currency"))).agg(
        F.percentile(finite(F.col("_rate")), 0.5).alias("day_median")
    )
    same = [F.col(c) == F.col(f"_{c}") for c in ("year", "month", "day")] + [F.col("currency").eqNullSafe(F.col("_currency"))]
    rate, median = F.col("_rate").cast("double"), F.col("day_median")
    far = finite(rate).isNull() | (rate > factor * median) | (rate < median / factor)
    return rated.join(medians, same).where(far).select("currency", "rate", "ts", dir_hour().alias("hour_start"), "day_median")


def rebased_snapshots(records: DataFrame, base: str = "ILS") -> DataFrame:
    """Every snapshot's rates divided by the rate of ``base``.

    Snapshots that do not quote ``base`` exactly once, with a finite rate
    above 0, give no rows; a junk rate gives a null cross rate.
    """
    entries = records.select("partition", "offset", "timestamp", F.map_entries(parse_snapshot(F.col("value"))).alias("entries"))
    quotes = entries.withColumn("quotes", F.filter("entries", lambda e: e["key"] == base)).where("size(quotes) = 1")
    based = quotes.withColumn("base_rate", positive(float_rate(F.get("quotes", F.lit(0))["value"])).cast("double")).where("base_rate is not null")
    each = based.select("partition", "offset", "timestamp", "base_rate", F.explode("entries").alias("entry"))
    rate = float_rate(F.col("entry.value")).cast("double") / F.col("base_rate")
    return each.select("partition", "offset", "timestamp", F.col("entry.key").alias("currency"), rate.alias("rate"))


def hourly_levels(lake: DataFrame) -> DataFrame:
    """Each currency's median usable rate in each lake hour."""
    return median_levels(lake, HOUR_KEYS).select("currency", dir_hour().alias("hour_start"), "level")


def correlations(lake: DataFrame, min_hours: int = 24) -> DataFrame:
    """How closely the hourly changes of every two currencies go together.

    A change is the logarithm of an hour's level over that of the hour before,
    where both exist. Pairs are formed from changes, of which there is one for
    each currency and hour however many ticks there are, and their sums are
    combined before the shuffle. Pairs with fewer than ``min_hours`` common
    hours are left out, and so are those in which one side never changed.
    """
    hours = Window.partitionBy("currency").orderBy("hour_start")
    next_hour = hours_between(F.lag("hour_start").over(hours), F.col("hour_start")) == 1
    change = F.when(next_hour, F.log(F.col("level") / F.lag("level").over(hours)))
    changes = hourly_levels(lake).select("hour_start", "currency", change.alias("change")).where("change is not null")
    side = lambda name: changes.select("hour_start", F.col("currency").alias(f"currency_{name}"), F.col("change").alias(name))
    pairs = side("a").join(side("b"), "hour_start").where("currency_a < currency_b").groupBy("currency_a", "currency_b")
    moved = lambda c: F.max(F.abs(c)) > 0
    compared = pairs.agg(F.count("*").alias("hours"), F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b")).alias("correlation"), (moved("a") & moved("b")).alias("moved"))
    return compared.where((F.col("hours") >= min_hours) & F.col("moved")).drop("moved")


def worst_falls(lake: DataFrame) -> DataFrame:
    """Each currency's greatest fall against the dollar between two hours, and when it was made up for.

    Rates are units per dollar, so a currency falls when its rate rises. Of
    equal falls the earliest low counts, then the earliest peak.
    """
    levels = hourly_levels(lake)
    hours = Window.partitionBy("currency").orderBy("hour_start")
    peak = F.min(F.struct("level", "hour_start")).over(hours.rowsBetween(Window.unboundedPreceding, -1))
    falls = levels.withColumn("peak", peak).withColumn("fall", 1 - F.col("peak.level") / F.col("level")).where("fall > 0")
    worst = falls.groupBy("currency").agg(F.max_by(F.struct("peak", "fall", F.col("hour_start").alias("low_hour")), F.struct("fall", -F.unix_date(F.to_date("hour_start")), -F.hour("hour_start"))).alias("worst"))
    worst = worst.select("currency", "worst.*")
    later = levels.select("currency", F.col("level").alias("later_level"), F.col("hour_start").alias("recovered_hour"))
    recovered = worst.join(later, "currency").where("recovered_hour > low_hour and later_level <= peak.level").groupBy("currency").agg(F.min("recovered_hour").alias("recovered_hour"))
    return worst.join(recovered, "currency", "left").select("currency", F.col("peak.hour_start").alias("peak_hour"), "low_hour", "fall", "recovered_hour")


def hourly_summaries(lake: DataFrame, k: int = 400) -> DataFrame:
    """A quantile sketch of the finite rates of each currency and lake hour, to be stored and merged.

    Its size is bounded by ``k``, whatever the number of ticks; with 400, ranks are off by less than one percent.
    """
    rate = finite(float_rate(F.col("rate")))
    rated = lake.where("currency is not null").select(*HOUR_KEYS, "currency", rate.alias("rate")).where("rate is not null")
    return rated.groupBy(*HOUR_KEYS, "currency").agg(F.kll_sketch_agg_float("rate", F.lit(k)).alias("sketch"))


def period_percentiles(summaries: DataFrame, k: int = 400) -> DataFrame:
    """The usual range of each currency's rates per day, week and month, from stored hourly summaries."""
    day = F.make_date("year", "month", "day")
    starts = F.create_map(*(x for name in ("day", "week", "month") for x in (F.lit(name), F.date_trunc(name, day).cast("date"))))
    periods = summaries.select("currency", "sketch", F.explode(starts).alias("period", "period_start"))
    merged = periods.groupBy("currency", "period", "period_start").agg(F.kll_merge_agg_float("sketch", F.lit(k)).alias("sketch"))
    percentile = lambda p: F.kll_sketch_get_quantile_float("sketch", F.lit(p)).cast("double")
    return merged.select(
        "currency", "period", "period_start", F.kll_sketch_get_n_float("sketch").alias("rates"),
        percentile(0.05).alias("p05"), percentile(0.5).alias("p50"), percentile(0.95).alias("p95"),
    )


def feed_outages(polls: DataFrame) -> DataFrame:
    """Each longest run of failed polls: its first poll, when it began, when the feed was back, and its length.

    Failed polls with the same next success belong to one outage. That success
    is looked for within the day, then among the first successes of later
    days, so only one row for each day is ever sorted in one place.
    """
    works = F.coalesce((F.col("status") == 200) & is_json_object(F.col("body")), F.lit(False))
    marked = polls.select(F.struct("requested_at", "poll_id").alias("poll"), F.to_date("requested_at").alias("day"), works.alias("works"))
    success = F.when(F.col("works"), F.col("poll"))
    latest_first = Window.partitionBy("day").orderBy(F.col("poll").desc())
    failed = marked.withColumn("back", F.last(success, ignorenulls=True).over(latest_first)).where("not works")
    runs = failed.groupBy("day", "back").agg(F.min("poll").alias("first"), F.count("*").alias("polls"))

    later = Window.orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    days = marked.groupBy("day").agg(F.min(success).alias("success")).select("day", F.min("success").over(later).alias("later_back"))
    outages = runs.join(days, "day").groupBy(F.coalesce("back", "later_back").alias("back")).agg(F.min("first").alias("first"), F.sum("polls").alias("failed_polls"))
    return outages.select(
        F.col("first.poll_id").alias("first_poll_id"),
        F.col("first.requested_at").alias("started_at"),
        F.col("back.requested_at").alias("back_at"),
        "failed_polls",
    )
