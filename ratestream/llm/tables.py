"""Reading text tables and dealing documents out to blocks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ratestream.session import checkpoint_root, run_folder
from ratestream.sources.tables import read_table


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def in_blocks(docs: DataFrame, per_partition: int = 4) -> DataFrame:
    """Ids and texts with a ``block`` number that spreads documents evenly by id.

    There are ``per_partition`` blocks for each shuffle partition, so a block
    stays small as the data grows along with ``spark.sql.shuffle.partitions``.
    Everything grouped by ``block`` shares one exchange of the texts. Rows
    without an id have no place in the order of documents and are left out.
    """
    blocks = per_partition * shuffle_partitions(docs.sparkSession)
    return docs.where("doc_id is not null").select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write the rows to a new folder under the checkpoint root and read them back.

    Later steps then start from files that all executors share, whatever
    happens to the executors that made them.
    """
    spark = df.sparkSession
    path = run_folder(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def held_elsewhere(keys: DataFrame) -> DataFrame:
    """Of (key, block, twice) rows, one per key and block, those whose key another block has too or that stand twice in theirs.

    A key has at most one row for each block, however many documents hold it.
    """
    other = F.count("*").over(Window.partitionBy("key")) > 1
    return keys.select("key", "block", (F.col("twice") | other).alias("again")).where("again").select("block", "key")


__all__ = ["checkpoint_root", "documents", "held_elsewhere", "in_blocks", "shuffle_partitions", "stored"]
