"""Readers: named tables, the hourly lake, the snapshot topic and the drop folder."""

from ratestream.sources.files import hadoop_fs, list_dirs, path_exists
from ratestream.sources.lake import preview_file, read_lake, read_lake_roots
from ratestream.sources.tables import read_table
from ratestream.sources.topic import read_drop_folder, read_topic, read_topic_archive, topic_archive_stream

__all__ = [
    "hadoop_fs",
    "list_dirs",
    "path_exists",
    "preview_file",
    "read_drop_folder",
    "read_lake",
    "read_lake_roots",
    "read_table",
    "read_topic",
    "read_topic_archive",
    "topic_archive_stream",
]
