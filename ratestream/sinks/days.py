"""A statistics table of which single days can be replaced.

``<path>/rows/<write>/day=2023-10-25/part-*.parquet`` holds the rows of each
write, and ``<path>/days/v=000012`` lists the folder that holds each day. A
write counts from the moment its list is complete, all of its days at once;
one that was cut off changes nothing. Days that a write does not touch are
neither read nor written. Replaced folders stay for readers that are still
busy and are left for the operator to remove.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from ratestream.sinks.tables import FolderTable
from ratestream.sources.files import list_dirs

NO_DAY = "none"  # files rows without an hour
DAY_LIST = StructType([StructField("day", StringType()), StructField("folder", StringType()), StructField("taken_until", TimestampType())])


def day_of(hour_start="hour_start"):
    """Name of the day that a row is filed under."""
    return F.coalesce(F.date_format(hour_start, "yyyy-MM-dd"), F.lit(NO_DAY))


def days_between(start: dt.datetime, end: dt.datetime) -> list[str]:
    """Names of the days that hold hours from ``start`` to before ``end``."""
    days = (end - dt.timedelta(microseconds=1)).date().toordinal() - start.date().toordinal() + 1
    return [str(start.date() + dt.timedelta(days=n)) for n in range(days)]


class DayTable:
    """Rows with an ``hour_start``, filed by its day. ``taken_until`` notes up to when a job has taken in its input."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self._lists = FolderTable(spark, f"{self.path}/days", DAY_LIST)

    def _list(self) -> tuple[dict[str, str], dt.datetime | None]:
        """Folder of each day, and the time noted with the last write. The list has one row for each day."""
        rows = self._lists.read().collect()
        return {r.day: r.folder for r in rows if r.day}, max((r.taken_until for r in rows if r.taken_until), default=None)

    def taken_until(self) -> dt.datetime | None:
        return self._list()[1]

    def read(self, days: list[str] | None = None) -> DataFrame:
        """The rows of these days, or of all; no other day's folder is listed."""
        folders, _ = self._list()
        paths = [folder for day, folder in folders.items() if days is None or day in set(days)]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace_days(self, rows: DataFrame, emptied: list[str] = (), taken_until: dt.datetime | None = None) -> None:
        """Make ``rows`` the whole content of every day they hold, and clear the ``emptied`` days that they don't.

        Each day is written by one task, since a day of statistics is small.
        """
        target = f"{self.path}/rows/{uuid.uuid4().hex}"
        filed = rows.select(*(F.col(f.name).cast(f.dataType) for f in self.schema.fields), day_of().alias("day"))
        filed.repartition("day").write.partitionBy("day").parquet(target)
        folders, before = self._list()
        folders = {day: folder for day, folder in folders.items() if day not in set(emptied)}
        folders |= {folder.rsplit("day=", 1)[1]: folder for folder in list_dirs(self.spark, f"{target}/day=*")}
        noted = taken_until or before
        listed = [(day, folder, noted) for day, folder in sorted(folders.items())] or [(None, None, noted)]
        self._lists.replace(self.spark.createDataFrame(listed, DAY_LIST).coalesce(1))
