import os

import pytest
from pyspark.errors import AnalysisException

from ratestream.cli import main
from ratestream.schemas import LEDGER
from ratestream.sinks.lake import write_lake
from ratestream.sinks.tables import FolderTable, publish_snapshots
from ratestream.sources.lake import read_lake
from ratestream.sources.topic import read_topic
from tests.helpers import hour, ntz_rows, ticks
from tests.test_rollup import F6_TICKS


def test_rollup_command_with_folder_tables(spark, scratch):
    lake, tables = f"{scratch}/lake", f"{scratch}/tables"
    write_lake(ticks(spark, F6_TICKS), lake)
    FolderTable(spark, f"{tables}/process_log", LEDGER).append(ntz_rows(spark, [hour("2023-06-18 16:00:00")]))
    args = ["rollup", "--lake", lake, "--tables", tables, "--now", "2023-06-18 20:15:00"]
    assert main(args, spark) == {"appended": 4, "marks": 2}
    assert main(args, spark) == {"appended": 0, "marks": 0}
    assert main(["dedupe", "--tables", tables], spark) == {"rows": 4}
    out = main(["backfill", "--lake", lake, "--tables", tables, "--from", "2023-06-18 16:00:00", "--to", "2023-06-18 17:00:00"], spark)
    assert out == {"rows": 4}


def test_catch_up_and_maintenance_commands(spark, scratch):
    lake, tables = f"{scratch}/lake", f"{scratch}/tables"
    write_lake(ticks(spark, F6_TICKS), lake)
    args = ["rollup", "--lake", lake, "--tables", tables, "--now", "2023-06-18 20:15:00", "--step-hours", "1", "--start", "2023-06-18 16:00:00"]
    assert main(args, spark) == {"appended": 4}
    assert main(["compact", "--source", lake, "--target", f"{scratch}/compact"], spark)["rows"] == 9
    assert main(["convert", "--source", lake, "--target", f"{scratch}/pq"], spark)["rows"] == 9
    assert read_lake(spark, f"{scratch}/pq", fmt="parquet").count() == 9


def test_file_ingest_command(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    with open(f"{landing}/a.csv", "w") as fh:
        fh.write("EUR,0.5,2023-06-18 13:00:00\nbad line\n")
    main(["ingest-files", "--landing", landing, "--lake", f"{scratch}/lake", "--quarantine", f"{scratch}/q", "--checkpoint", f"{scratch}/ck", "--trigger", "available_now"], spark)
    assert spark.read.json(f"{scratch}/lake").count() == 1
    assert spark.read.json(f"{scratch}/q").count() == 1


def test_kafka_wiring_reaches_the_kafka_source(spark):
    # No Kafka connector is on this classpath: reaching the lookup of the
    # "kafka" source shows the reader and writer are wired to it.
    with pytest.raises(AnalysisException, match="(?i)kafka"):
        read_topic(spark, "localhost:9", "rates")
    records = spark.createDataFrame([(bytearray(b"{}"),)], "value binary")
    with pytest.raises(AnalysisException, match="(?i)kafka"):
        publish_snapshots(records, "localhost:9", "rates")
