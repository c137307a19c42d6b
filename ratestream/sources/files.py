"""Directory listings through the cluster's Hadoop file system."""

from __future__ import annotations

from pyspark.sql import SparkSession

# By default, a file stream skips files a week older than the newest one it has seen.
ANY_AGE = {"maxFileAge": "100000d"}

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def list_folders_together(spark: SparkSession) -> None:
    """Let each task list many folders; by default Spark starts a task for each one, up to 10,000.

    This holds for the rest of the session, since a stream lists its folders for as long as it runs.
    """
    most = 4 * spark.sparkContext.defaultParallelism
    if int(spark.conf.get(LISTING_TASKS)) > most:
        spark.conf.set(LISTING_TASKS, str(most))


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop ``FileSystem`` and ``Path`` object for a path (HDFS, object store or local)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, pattern: str) -> list[str]:
    """Directories matching a glob pattern, as fully qualified paths."""
    fs, jpath = hadoop_fs(spark, pattern)
    statuses = fs.globStatus(jpath)
    if statuses is None:
        return []
    return sorted(str(s.getPath().toString()) for s in statuses if s.isDirectory())


def folder_bytes(spark: SparkSession, path: str) -> int:
    """The size of all files below a folder."""
    fs, jpath = hadoop_fs(spark, path)
    return int(fs.getContentSummary(jpath).getLength())
