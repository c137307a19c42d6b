"""Keeping the stored statistics table consistent with the lake."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STAT_COLUMNS = ("average_rate", "min_rate", "max_rate")
KEY = ["hour_start", "currency"]


def first_inserts(stored: DataFrame) -> DataFrame:
    """Stored rows without repeats: per (hour_start, currency) the row with the least id.

    Rows with a null hour_start predate the column and are all kept. The
    least row is found by a partial ``min`` over ``(id, row)``, so a hot pair
    costs one buffer per task.
    """
    others = [c for c in stored.columns if c not in ("id", *KEY)]
    keyed = stored.where(F.col("hour_start").isNotNull())
    firsts = keyed.groupBy(*KEY).agg(F.min(F.struct("id", *others)).alias("r"))
    kept = firsts.select(F.col("r.id").alias("id"), *KEY, *[F.col(f"r.{c}").alias(c) for c in others])
    legacy = stored.where(F.col("hour_start").isNull())
    return kept.unionByName(legacy).select(*stored.columns)


def _same(a: Column, b: Column, rel: float) -> Column:
    larger = F.greatest(F.abs(a), F.abs(b))
    # NaN ranks above infinity, so this leaves finite values only.
    close = (larger < float("inf")) & (F.abs(a - b) <= F.lit(rel) * larger)
    return a.eqNullSafe(b) | F.coalesce(close, F.lit(False))


def reconcile(stored: DataFrame, recomputed: DataFrame, rel: float = 1e-6) -> DataFrame:
    """Pairs whose stored and recomputed statistics disagree, or that one side lacks.

    Stored rows are first reduced to their first insert; a full outer join on
    (hour_start, currency) then compares each statistic within ``rel``
    relative difference, NaN equal to NaN and null to null.
    """
    left = first_inserts(stored.where(F.col("hour_start").isNotNull())).select(
        *KEY, *[F.col(c).alias(f"s_{c}") for c in STAT_COLUMNS], F.lit(True).alias("_s")
    )
    right = recomputed.select(*KEY, *[F.col(c).alias(f"l_{c}") for c in STAT_COLUMNS], F.lit(True).alias("_l"))
    joined = left.join(right, KEY, "full_outer")
    agree = F.lit(True)
    for c in STAT_COLUMNS:
        agree = agree & _same(F.col(f"s_{c}").cast("double"), F.col(f"l_{c}").cast("double"), rel)
    status = (
        F.when(F.col("_l").isNull(), F.lit("only_stored"))
        .when(F.col("_s").isNull(), F.lit("only_lake"))
        .when(~agree, F.lit("differs"))
    )
    return joined.select(
        *KEY,
        status.alias("status"),
        F.col("s_average_rate").alias("stored_average"),
        F.col("l_average_rate").alias("lake_average"),
        F.col("s_min_rate").alias("stored_min"),
        F.col("l_min_rate").alias("lake_min"),
        F.col("s_max_rate").alias("stored_max"),
        F.col("l_max_rate").alias("lake_max"),
    ).where(F.col("status").isNotNull())
