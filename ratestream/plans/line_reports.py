"""Reports over text lines dropped in the landing folder (table ``tick_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratestream.operators.ticks import split_tick_lines
from ratestream.sources.tables import read_table


def _split(spark: SparkSession, folder: str) -> DataFrame:
    return split_tick_lines(read_table(spark, folder, "tick_lines"))


def parse_tick_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Dropped lines that are well-formed ticks, split into currency, rate text and instant."""
    return _split(spark, folder).where("is_tick").select("file_name", "line_no", "currency", "rate", "ts")


def tick_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Dropped lines that are not well-formed ticks, as stored, for quarantine."""
    return _split(spark, folder).where("NOT is_tick").select("file_name", "line_no", "value")


_CLEAN = "regexp_replace(regexp_replace(value, '^\ufeff', ''), '\\r$', '')"
_THIRD = f"split_part({_CLEAN}, ',', 3)"
_TIME_OK = (
    f"len(string_split({_CLEAN}, ',')) = 3 AND "
    f"regexp_full_match({_THIRD}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})?') "
    f"AND TRY_CAST({_THIRD} AS TIMESTAMPTZ) IS NOT NULL"
)

PARSE_TICK_LINES_SQL = f"""
SELECT file_name, line_no, split_part({_CLEAN}, ',', 1) AS currency, split_part({_CLEAN}, ',', 2) AS rate,
       CASE WHEN regexp_matches({_THIRD}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN CAST({_THIRD} AS TIMESTAMPTZ)
            ELSE CAST({_THIRD} || 'Z' AS TIMESTAMPTZ) END AS ts
FROM tick_lines WHERE {_TIME_OK}
"""

TICK_LINE_REJECTS_SQL = f"""
SELECT file_name, line_no, value FROM tick_lines WHERE NOT coalesce({_TIME_OK}, false)
"""
