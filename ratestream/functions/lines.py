"""Dropped text lines of the form ``currency,rate,ts``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, a space or T, HH:mm:ss, an optional fraction, an optional Z or +hh:mm offset.
TICK_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"
ZONE_SUFFIX_PATTERN = r"(Z|[+-][0-9]{2}:[0-9]{2})$"


def clean_line(value: Column) -> Column:
    """The line without a leading byte-order mark or a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(value, "^\ufeff", ""), "\r$", "")


def line_fields(line: Column) -> Column:
    """The line split on every comma (empty fields kept)."""
    return F.split(line, ",", -1)


def tick_time(text: Column) -> Column:
    """The instant named by a tick's time field, or null when it is not one.

    The field must match the pattern exactly; text without an offset is UTC.
    Impossible dates such as February 30 give null.
    """
    zoned = F.when(text.rlike(ZONE_SUFFIX_PATTERN), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(TICK_TIME_PATTERN), zoned.try_cast("timestamp"))
