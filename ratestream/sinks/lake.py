"""Appending ticks to the hourly lake."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratestream import DEFAULT_TZ
from ratestream.functions.clock import hour_keys, local_ntz
from ratestream.schemas import HOUR_KEYS
from ratestream.sources.files import hadoop_fs, path_exists
from ratestream.sources.lake import JSON_OPTIONS


def with_hour_keys(ticks: DataFrame, tz: str = DEFAULT_TZ, time_col: str = "ts") -> DataFrame:
    """Ticks with ``year, month, day, hour`` of ``time_col``'s local hour in ``tz``."""
    local = local_ntz(F.col(time_col), tz)
    base = [c for c in ticks.columns if c not in HOUR_KEYS]
    return ticks.select(*base, *hour_keys(local))


def write_lake(
    ticks: DataFrame,
    root: str,
    tz: str = DEFAULT_TZ,
    time_col: str | None = "ts",
    fmt: str = "json",
    layout: str = "hive",
    files_per_hour: int | None = None,
    clustered: bool = True,
) -> None:
    """Append ticks to the directory of the local hour of ``time_col``.

    With ``time_col=None`` the rows keep the hour keys they carry, which
    copies a lake into another root or layout unchanged.
    Rows whose time is null have no hour and are not written. Existing files
    are kept: appending the same ticks twice doubles them. With
    ``files_per_hour`` the rows of one hour are spread over that many tasks by
    a hash of the row, which bounds the files per hour and splits hot hours.
    Otherwise, with ``clustered`` (the default for batch loads), rows are
    range-partitioned on the hour keys and the instant before the write:
    each task writes a contiguous slice of time, so an hour gets as many
    files as its size needs, a hot hour is split over several tasks, and the
    file count does not grow with the number of input tasks. Streams are
    never repartitioned here.
    """
    if path_exists(ticks.sparkSession, f"{root.rstrip('/')}/_spark_metadata"):
        raise ValueError(f"{root} is written by a stream, whose readers would not see these rows; use another root")
    if time_col is None:
        filed = ticks.select("currency", "rate", "ts", *HOUR_KEYS)
    else:
        filed = with_hour_keys(ticks.where(F.col(time_col).isNotNull()), tz, time_col)
    if files_per_hour:
        salt = F.pmod(F.xxhash64(*filed.columns), F.lit(files_per_hour))
        filed = filed.repartition(*[F.col(k) for k in HOUR_KEYS], salt)
    elif clustered and not filed.isStreaming:
        filed = filed.repartitionByRange(*[F.col(k) for k in HOUR_KEYS], F.col("ts"))
    if layout == "hive":
        _write(filed, root, fmt)
        return
    if layout != "positional":
        raise ValueError(f"unknown lake layout {layout!r}")
    # Spark writes key=value directories; they are staged under a hidden
    # folder of the root and then moved into root/Y/M/D/H/ file by file.
    staging = f"{root.rstrip('/')}/_incoming-{uuid.uuid4().hex[:12]}"
    _write(filed, staging, fmt)
    spark = ticks.sparkSession
    fs, jstaging = hadoop_fs(spark, staging)
    jvm = spark.sparkContext._jvm
    Path = jvm.org.apache.hadoop.fs.Path
    made = set()
    # One call per file for its path; the hour keys are read from the text.
    for status in fs.globStatus(Path(staging + "/year=*/month=*/day=*/hour=*/*")) or []:
        src = status.getPath()
        parts = str(src.toString()).rsplit("/", 5)
        name = parts[-1]
        if name.startswith(("_", ".")):
            continue
        keys = [part.split("=", 1)[1] for part in parts[1:5]]
        target = f"{root.rstrip('/')}/{'/'.join(keys)}"
        if target not in made:
            fs.mkdirs(Path(target))
            made.add(target)
        if not fs.rename(src, Path(f"{target}/{name}")):
            raise OSError(f"could not move {src} to {target}; the files not moved yet are in {staging}")
    # The staging folder was made by this call and is empty of data now.
    fs.delete(jstaging, True)


def _write(filed: DataFrame, path: str, fmt: str) -> None:
    writer = filed.write.mode("append").partitionBy(*HOUR_KEYS).format(fmt)
    if fmt == "json":
        writer = writer.options(**JSON_OPTIONS)
    writer.save(path)
