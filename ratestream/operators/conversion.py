"""Amounts converted at the rate that was in force when they were paid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ratestream.functions.rates import float_rate
from ratestream.operators.market import positive


def last_rate(*order: str | Column) -> Column:
    """The last known rate up to the row, within its currency's period."""
    return F.last("rate", ignorenulls=True).over(Window.partitionBy("currency", "period").orderBy(*order))


def in_dollars(payments: DataFrame, ticks: DataFrame, hours: int = 6) -> DataFrame:
    """Payments with the ``rate`` of their currency at ``paid_at`` (units per dollar) and ``amount_usd``.

    The rate is that of the latest tick at or before ``paid_at``, however old;
    of several at that instant, the greatest. Ticks without a time or a finite
    rate above 0 are ignored. Without a rate, or without ``paid_at``, both
    columns are null. Other columns of the payments pass through, except that
    ``rate`` and ``amount_usd`` are replaced.

    Time is cut into periods of ``hours``. Payments and ticks of one currency
    and period are sorted together, so a busy currency is spread over many
    tasks. What a period takes over from those before it is worked out on one
    row for each currency and period, and joins the period as its first tick.
    """
    payments = payments.drop("rate", "amount_usd")
    period = lambda at: F.floor(F.unix_micros(at) / (hours * 3_600_000_000)).alias("period")
    rates = ticks.select("currency", F.col("ts").alias("at"), positive(float_rate(F.col("rate"))).alias("rate"))
    rates = rates.where("currency is not null and at is not null and rate is not null").select("*", period(F.col("at")))

    dated = payments.where("paid_at is not null")
    closing = rates.groupBy("currency", "period").agg(F.max(F.struct("at", "rate")).alias("last")).select("currency", "period", "last.rate")
    paid = dated.select("currency", period(F.col("paid_at"))).distinct().withColumn("rate", F.lit(None).cast("float"))
    periods = closing.unionByName(paid).groupBy("currency", "period").agg(F.max("rate").alias("rate"))
    before = Window.partitionBy("currency").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    opening = periods.select("currency", "period", F.last("rate", ignorenulls=True).over(before).alias("rate")).where("rate is not null")

    payment = F.struct(*payments.columns)
    rows = dated.select("currency", period(F.col("paid_at")), F.col("paid_at").alias("at"), payment.alias("payment"))
    rows = rows.unionByName(rates, allowMissingColumns=True).unionByName(opening, allowMissingColumns=True)
    # Ticks come before payments of the same instant, and the greatest of them comes last.
    in_force = last_rate(F.col("at").asc_nulls_first(), F.col("payment").isNotNull(), "rate")
    converted = rows.select("payment", in_force.alias("rate")).where("payment is not null").select("payment.*", "rate")
    undated = payments.where("paid_at is null").withColumn("rate", F.lit(None).cast("float"))
    return converted.unionByName(undated).withColumn("amount_usd", F.col("amount") / F.col("rate"))
