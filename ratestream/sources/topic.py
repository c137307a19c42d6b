"""The snapshot topic and the landing folder of dropped text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratestream.schemas import TOPIC_RECORD
from ratestream.sources.files import ANY_AGE, list_folders_together

RECORD_COLUMNS = [f.name for f in TOPIC_RECORD.fields]
RECORD_KEY = ["topic", "partition", "offset"]


def read_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting: str = "earliest",
    ending: str = "latest",
    stream: bool = False,
    **options: str,
) -> DataFrame:
    """Records of one topic through Spark's Kafka source.

    A batch read covers ``starting`` to ``ending`` offsets; a stream starts at
    ``starting`` and resumes from its checkpoint afterwards. Needs the
    ``spark-sql-kafka`` package on the classpath.
    """
    reader = spark.readStream if stream else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
    )
    if not stream:
        reader = reader.option("endingOffsets", ending)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def read_topic_archive(spark: SparkSession, path: str, dedupe: bool = False) -> DataFrame:
    """Records of a topic archived as Parquet with the topic source's schema.

    The result equals a batch read of the topic from its earliest to its
    latest offsets. An archiver that delivers at least once may store a record
    twice: with ``dedupe`` copies, which share (topic, partition, offset),
    collapse to one row, at the cost of a shuffle of every payload.
    """
    records = spark.read.schema(TOPIC_RECORD).parquet(path).select(*RECORD_COLUMNS)
    return records.dropDuplicates(RECORD_KEY) if dedupe else records


def topic_archive_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """A topic archive folder read as a stream of records, oldest files first.

    Each new archive file is picked up once; the stream stands in for the
    Kafka source wherever only the archive is reachable.
    """
    reader = spark.readStream.schema(TOPIC_RECORD).options(**ANY_AGE).option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder).select(*RECORD_COLUMNS)


def read_drop_folder(spark: SparkSession, folder: str, stream: bool = False, file_glob: str | None = None) -> DataFrame:
    """Lines of the text files in a landing folder: ``file_name``, ``value``.

    Line endings (``\\n``, ``\\r\\n``) are removed; empty lines are kept. As a
    stream, each new file is read once, however old it is, and the position is
    kept in the query's checkpoint.
    """
    reader = spark.readStream.options(**ANY_AGE) if stream else spark.read
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    list_folders_together(spark)
    lines = reader.format("text").option("lineSep", "\n").load(folder)
    line = F.regexp_replace("value", "\r$", "")
    return lines.select(F.col("_metadata.file_path").alias("file_name"), line.alias("value"))
