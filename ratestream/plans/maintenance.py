"""Lake maintenance: compacting small files and converting the file format.

Both write a complete new lake root and leave the source untouched, so a
reader never sees an hour half rewritten: it keeps reading the old root
until it is pointed at the new one, whose write has committed (``_SUCCESS``)
when these functions return.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratestream.schemas import HOUR_KEYS
from ratestream.sources.files import folder_bytes
from ratestream.sources.lake import JSON_OPTIONS, read_lake


# Bytes of lake files that one task rewrites, unless a single hour holds more.
TASK_BYTES = 32 << 20


def _rewrite(lake: DataFrame, target: str, fmt: str, max_files: int | None, size: int) -> None:
    if max_files:
        # Rows of one hour go to at most max_files tasks, chosen by a
        # deterministic hash so a retried task rewrites the same rows.
        salt = F.pmod(F.xxhash64(*lake.columns), F.lit(max_files))
        # A task sorts its rows by hour, so the number of tasks follows the lake's size.
        tasks = max(int(lake.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // TASK_BYTES)
        lake = lake.repartition(tasks, *HOUR_KEYS, salt)
    writer = lake.write.mode("errorifexists").partitionBy(*HOUR_KEYS).format(fmt)
    if fmt == "json":
        writer = writer.options(**JSON_OPTIONS)
    writer.save(target)


def compact_lake(
    spark: SparkSession,
    source: str,
    target: str,
    max_files: int = 1,
    fmt: str = "json",
    layout: str = "hive",
) -> DataFrame:
    """Rewrite a lake so each hour directory holds at most ``max_files`` files; returns the new lake.

    Every hour keeps exactly its multiset of rows. With ``max_files = 1`` an
    hour is written by one task, so the largest hour bounds the task size;
    raise ``max_files`` for lakes with very large hours.
    """
    _rewrite(read_lake(spark, source, fmt, layout), target, fmt, max_files, folder_bytes(spark, source))
    return read_lake(spark, target, fmt)


def convert_lake(
    spark: SparkSession,
    source: str,
    target: str,
    source_fmt: str = "json",
    target_fmt: str = "parquet",
    layout: str = "hive",
    max_files: int | None = None,
) -> DataFrame:
    """Copy a lake into another file format with the same hour partitions; returns the new lake.

    Converting JSON Lines to Parquet gives columnar, compressed hour files
    that the roll-up reads with column pruning and a vectorized scan.
    """
    _rewrite(read_lake(spark, source, source_fmt, layout), target, target_fmt, max_files, folder_bytes(spark, source))
    return read_lake(spark, target, target_fmt)
