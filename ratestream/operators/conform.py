"""The column rules of the raw rates table and the statistics table.

Spark's file tables do not enforce ``NOT NULL`` or lengths, and a database
would reject a whole batch on one bad row, so rows are checked here and the
rejects are kept apart for quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratestream import DEFAULT_TZ
from ratestream.functions.clock import local_ntz
from ratestream.functions.rates import float_rate

MAX_CODE_LENGTH = 10


def code_ok(currency: Column) -> Column:
    """A currency code the tables accept: not null, at most 10 characters (blanks count)."""
    return currency.isNotNull() & (F.char_length(currency) <= MAX_CODE_LENGTH)


def conform_raw(ticks: DataFrame, now: Column | None = None) -> DataFrame:
    """Ticks as raw-table rows, each marked ``accepted``.

    ``rate`` is the float rate (NaN and infinity count as present); a null
    ``ts`` takes the load time, one value per run, as the table's default would.
    """
    load_time = now if now is not None else F.current_timestamp()
    rate = float_rate(F.col("rate"))
    return ticks.select(
        "currency",
        rate.alias("rate"),
        F.coalesce(F.col("ts"), load_time).alias("ts"),
        (code_ok(F.col("currency")) & rate.isNotNull()).alias("accepted"),
    )


def split_raw(ticks: DataFrame, now: Column | None = None, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Accepted raw-table rows (``*keep, currency, rate, ts``) and the rejected input rows unchanged.

    Input without a ``ts`` column gets the load time for every row, as the
    table's default would fill it.
    """
    rate = float_rate(F.col("rate"))
    ok = code_ok(F.col("currency")) & rate.isNotNull()
    load_time = now if now is not None else F.current_timestamp()
    ts = F.coalesce(F.col("ts"), load_time) if "ts" in ticks.columns else load_time
    accepted = ticks.where(ok).select(*keep, "currency", rate.alias("rate"), ts.alias("ts"))
    rejected = ticks.where(~ok)
    return accepted, rejected


def conform_stats(stats: DataFrame, tz: str = DEFAULT_TZ, now: Column | None = None) -> DataFrame:
    """Hourly statistics as statistics-table rows, each marked ``accepted``.

    The three statistics are narrowed to 32-bit floats, ``ts`` is the hour and
    ``insert_date`` the local run time; a row is accepted with a valid code and
    three non-null statistics.
    """
    run_time = local_ntz(now if now is not None else F.current_timestamp(), tz)
    narrowed = [F.col(c).cast("float").alias(c) for c in ("average_rate", "min_rate", "max_rate")]
    ok = code_ok(F.col("currency")) & F.col("average_rate").isNotNull() & F.col("min_rate").isNotNull() & F.col("max_rate").isNotNull()
    return stats.select(
        "hour_start",
        "currency",
        *narrowed,
        F.col("hour_start").alias("ts"),
        run_time.alias("insert_date"),
        ok.alias("accepted"),
    )


def split_stats(stats: DataFrame, tz: str = DEFAULT_TZ, now: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Statistics-table rows that pass the column rules, and the rejected rows, both as ``conform_stats`` gives them."""
    marked = conform_stats(stats, tz, now)
    return marked.where("accepted").drop("accepted"), marked.where("NOT accepted").drop("accepted")
