"""SQL tables the jobs append to, and the snapshot topic they publish to.

``JdbcTable`` is a table of a SQL database reached through Spark's JDBC data
source. ``FolderTable`` keeps the same rows as Parquet in a shared folder, for
deployments (and tests) without a database: appends add files to the current
version, and a full rewrite (deduplication, backfill) writes a new version
beside the old one, which becomes current only once its write has committed.
A version whose write was cut off is passed over. Of the versions that one
``FolderTable`` wrote, it keeps the current one and the one before, for readers
that are still busy; all others are left for the operator to remove.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratestream.sources.files import hadoop_fs, list_dirs, path_exists

_VERSION_DIGITS = 6


class FolderTable:
    """A Parquet table in a shared folder: ``<path>/v=000001/part-*.parquet``.

    ``defaults`` fills columns of the schema that appended rows lack, as the
    database would (insert time); ``id_column`` is filled with increasing
    unique numbers above the table's greatest id.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        defaults: dict[str, Callable[[], Column]] | None = None,
        id_column: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.defaults = defaults or {}
        self.id_column = id_column
        self._written: list[int] = []

    def _versions(self) -> list[int]:
        """Numbers of the versions that are complete."""
        return [v for v in self._started() if path_exists(self.spark, f"{self._version_path(v)}/_SUCCESS")]

    def _started(self) -> list[int]:
        return sorted(int(d.rsplit("v=", 1)[1]) for d in list_dirs(self.spark, f"{self.path}/v=*"))

    def _new_version(self) -> int:
        return max(self._started(), default=0) + 1

    def _version_path(self, version: int) -> str:
        return f"{self.path}/v={version:0{_VERSION_DIGITS}d}"

    def read(self) -> DataFrame:
        versions = self._versions()
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._version_path(versions[-1]))

    def _conform(self, rows: DataFrame) -> DataFrame:
        cols = []
        for field in self.schema.fields:
            if field.name in rows.columns:
                cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
            elif field.name == self.id_column:
                cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            elif field.name in self.defaults:
                cols.append(self.defaults[field.name]().cast(field.dataType).alias(field.name))
            else:
                cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        conformed = rows.select(*cols)
        if self.id_column and self.id_column not in rows.columns:
            # One scalar from the id column only; ids are unique and increase
            # with the partition and position of each new row.
            top = self.read().agg(F.max(self.id_column)).first()[0] or 0
            conformed = conformed.withColumn(self.id_column, F.monotonically_increasing_id() + F.lit(top + 1))
        return conformed

    def append(self, rows: DataFrame) -> None:
        versions = self._versions()
        version = versions[-1] if versions else self._new_version()
        self._conform(rows).write.mode("append").parquet(self._version_path(version))

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows`` the table's content; they may be computed from the current version."""
        version = self._new_version()
        self._conform(rows).write.parquet(self._version_path(version))
        self._written.append(version)
        while len(self._written) > 2:
            fs, old = hadoop_fs(self.spark, self._version_path(self._written.pop(0)))
            fs.delete(old, True)


class JdbcTable:
    """A table of a SQL database, through Spark's JDBC source and sink.

    ``properties`` carries the driver class, user and password; nothing is
    read from the environment. ``column_types`` sets the column types Spark
    uses when it creates the table (``createTableColumnTypes``).
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str,
        properties: dict[str, str] | None = None,
        column_types: str | None = None,
        batch_size: int = 10000,
    ):
        self.spark = spark
        self.url = url
        self.table = table
        self.properties = dict(properties or {})
        self.column_types = column_types
        self.batch_size = batch_size

    def read(self, query: str | None = None) -> DataFrame:
        reader = (
            self.spark.read.format("jdbc")
            .option("url", self.url)
            .option("preferTimestampNTZ", "true")
            .option("pushDownAggregate", "true")
        )
        reader = reader.option("query", query) if query else reader.option("dbtable", self.table)
        for key, value in self.properties.items():
            reader = reader.option(key, value)
        return reader.load()

    def _writer(self, rows: DataFrame, mode: str):
        writer = (
            rows.write.format("jdbc")
            .mode(mode)
            .option("url", self.url)
            .option("dbtable", self.table)
            .option("batchsize", str(self.batch_size))
        )
        if self.column_types:
            writer = writer.option("createTableColumnTypes", self.column_types)
        for key, value in self.properties.items():
            writer = writer.option(key, value)
        return writer

    def append(self, rows: DataFrame) -> None:
        """Insert rows; columns the database fills (``id``, defaults) are left out of ``rows``."""
        self._writer(rows, "append").save()

    def replace(self, rows: DataFrame) -> None:
        """Truncate and refill. ``rows`` is materialised first, since it may read this table."""
        frozen = rows.checkpoint(eager=True)
        self._writer(frozen, "overwrite").option("truncate", "true").save()


def publish_snapshots(records: DataFrame, servers: str, topic: str, **options: str):
    """Publish a ``value`` column as keyless records of a topic (batch or stream).

    For a stream, the returned writer still needs a checkpoint location and
    ``start()``; for a batch the records are sent at once.
    """
    out = records.select(F.col("value").cast("binary").alias("value"))
    if out.isStreaming:
        writer = out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
        for key, value in options.items():
            writer = writer.option(key, value)
        return writer
    writer = out.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save()
    return None
