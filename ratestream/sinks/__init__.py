"""Writers: the hourly lake, SQL tables, folder tables and the snapshot topic."""

from ratestream.sinks.lake import write_lake
from ratestream.sinks.tables import FolderTable, JdbcTable, publish_snapshots

__all__ = ["FolderTable", "JdbcTable", "publish_snapshots", "write_lake"]
