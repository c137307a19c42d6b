"""Named tables stored as Parquet in one folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratestream.sources.files import ANY_AGE, hadoop_fs


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables; its own schema is used."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    """The same table read as a stream, whether it is one file or a folder of part files."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    fs, jpath = hadoop_fs(spark, path)
    reader = spark.readStream.schema(schema).options(**ANY_AGE)
    if fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
