"""Command-line entry points for scheduled runs.

    python -m ratestream.cli rollup --lake s3a://rates/lake --tables s3a://rates/tables
    python -m ratestream.cli rollup --lake /lake --jdbc-url jdbc:mysql://db/rates --jdbc-properties db.properties
    python -m ratestream.cli ingest-topic --servers broker:9092 --topic rates --lake /lake/topic --checkpoint /ck/topic
    python -m ratestream.cli ingest-files --landing /landing --lake /lake/files --quarantine /q --checkpoint /ck/files
    python -m ratestream.cli backfill --lake /lake --tables /tables --from "2023-10-25 00:00" --to "2023-10-27 00:00"
    python -m ratestream.cli compact --source /lake --target /lake-v2 --max-files 4
    python -m ratestream.cli convert --source /lake --target /lake-parquet

Every location and secret is an argument: database credentials come from a
properties file (``key=value`` lines: ``user``, ``password``, ``driver``).
Tables live either in a SQL database (``--jdbc-url``) or as folder tables
(``--tables``). ``--now`` defaults to the current local time in ``--tz``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys
from zoneinfo import ZoneInfo

from ratestream import DEFAULT_TZ
from ratestream.schemas import LEDGER, RAW_TICK, STORED_STATS
from ratestream.session import build_session
from ratestream.sinks.tables import FolderTable, JdbcTable

STATS_COLUMN_TYPES = "currency VARCHAR(10)"


def _properties(path: str | None) -> dict[str, str]:
    if not path:
        return {}
    props = {}
    with open(path, encoding="utf-8") as fh:
        for line in fh:
            line = line.strip()
            if line and not line.startswith("#") and "=" in line:
                key, value = line.split("=", 1)
                props[key.strip()] = value.strip()
    return props


def _tables(spark, args):
    """(ledger table, statistics table) from the arguments."""
    if args.jdbc_url:
        props = _properties(args.jdbc_properties)
        ledger = JdbcTable(spark, args.jdbc_url, args.ledger_table, props)
        stats = JdbcTable(spark, args.jdbc_url, args.stats_table, props, column_types=STATS_COLUMN_TYPES)
        return ledger, stats
    if not args.tables:
        raise SystemExit("give --tables or --jdbc-url")
    base = args.tables.rstrip("/")
    return (
        FolderTable(spark, f"{base}/{args.ledger_table}", LEDGER),
        FolderTable(spark, f"{base}/{args.stats_table}", STORED_STATS, id_column="id"),
    )


def _now(args) -> dt.datetime:
    if args.now:
        return dt.datetime.fromisoformat(args.now)
    return dt.datetime.now(ZoneInfo(args.tz)).replace(tzinfo=None)


def _lake(spark, args):
    from ratestream.sources.lake import read_lake_roots

    return read_lake_roots(spark, [(root, args.lake_format, args.layout) for root in [args.lake, *args.also]])


def cmd_rollup(spark, args) -> dict:
    from ratestream.plans.rollup import catch_up, rollup_run

    ledger, stats = _tables(spark, args)
    lake = _lake(spark, args)
    if args.step_hours:
        appended = catch_up(spark, lake, ledger, stats, _now(args), args.step_hours, args.start, args.tz)
        return {"appended": appended.count()}
    appended, marks = rollup_run(spark, lake, ledger, stats, _now(args), args.start, args.tz)
    return {"appended": appended.count(), "marks": marks.count()}


def cmd_backfill(spark, args) -> dict:
    from ratestream.plans.rollup import backfill

    _, stats = _tables(spark, args)
    table = backfill(_lake(spark, args), stats, args.from_hour, args.to_hour, args.tz)
    return {"rows": table.count()}


def cmd_dedupe(spark, args) -> dict:
    from ratestream.plans.rollup import dedupe_table

    _, stats = _tables(spark, args)
    return {"rows": dedupe_table(stats).count()}


def _stream_source(spark, args):
    from ratestream.sources.topic import read_topic, topic_archive_stream

    if args.servers:
        return read_topic(spark, args.servers, args.topic, starting=args.starting, stream=True)
    return topic_archive_stream(spark, args.archive)


def cmd_ingest_topic(spark, args) -> dict:
    from ratestream.streaming.ingest import ingest_snapshots

    query = ingest_snapshots(_stream_source(spark, args), args.lake, args.checkpoint, args.tz, args.trigger, args.lake_format)
    query.awaitTermination()
    return {"query": str(query.id)}


def cmd_ingest_files(spark, args) -> dict:
    from ratestream.sources.topic import read_drop_folder
    from ratestream.streaming.ingest import ingest_tick_files

    lines = read_drop_folder(spark, args.landing, stream=True)
    queries = ingest_tick_files(lines, args.lake, args.quarantine, args.checkpoint, args.tz, args.trigger, args.lake_format)
    for query in queries:
        query.awaitTermination()
    return {"queries": [str(q.id) for q in queries]}


def cmd_ingest_raw(spark, args) -> dict:
    from ratestream.streaming.ingest import ingest_raw_ticks, ingest_raw_ticks_jdbc

    source = _stream_source(spark, args)
    if args.jdbc_url:
        table = JdbcTable(spark, args.jdbc_url, args.raw_table, _properties(args.jdbc_properties), column_types=STATS_COLUMN_TYPES)
        queries = ingest_raw_ticks_jdbc(source, table, args.quarantine, args.checkpoint, args.trigger)
    else:
        queries = ingest_raw_ticks(source, f"{args.tables.rstrip('/')}/{args.raw_table}", args.quarantine, args.checkpoint, args.trigger)
    for query in queries:
        query.awaitTermination()
    return {"queries": [str(q.id) for q in queries], "schema": RAW_TICK.simpleString()}


def cmd_compact(spark, args) -> dict:
    from ratestream.plans.maintenance import compact_lake

    lake = compact_lake(spark, args.source, args.target, args.max_files, args.lake_format, args.layout)
    return {"target": args.target, "rows": lake.count()}


def cmd_convert(spark, args) -> dict:
    from ratestream.plans.maintenance import convert_lake

    lake = convert_lake(spark, args.source, args.target, args.lake_format, "parquet", args.layout, args.max_files)
    return {"target": args.target, "rows": lake.count()}


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="ratestream", description="Exchange-rate lake jobs on Spark.")
    sub = top.add_subparsers(dest="command", required=True)

    def common(p, lake=True, tables=False, stream=False):
        p.add_argument("--tz", default=DEFAULT_TZ, help="zone of the local hours")
        p.add_argument("--lake-format", default="json", choices=["json", "parquet"])
        p.add_argument("--layout", default="hive", choices=["hive", "positional"])
        if lake:
            p.add_argument("--lake", required=True, help="lake root")
            if tables:
                p.add_argument("--also", nargs="*", default=[], help="lake roots of other writers, rolled up together with --lake")
        if tables:
            p.add_argument("--tables", help="folder of folder tables")
            p.add_argument("--jdbc-url", help="SQL database holding the tables")
            p.add_argument("--jdbc-properties", help="file of user, password and driver for the database")
            p.add_argument("--ledger-table", default="process_log")
            p.add_argument("--stats-table", default="hour_stats")
            p.add_argument("--raw-table", default="raw_rates")
        if stream:
            p.add_argument("--servers", help="Kafka bootstrap servers")
            p.add_argument("--topic", default="rates")
            p.add_argument("--starting", default="latest", help="offsets of a first run")
            p.add_argument("--archive", help="topic archive folder, when no broker is given")
            p.add_argument("--checkpoint", required=True, help="stream checkpoint, outside the lake root")
            p.add_argument("--trigger", default=None, help="processing-time interval; default: process what is there and stop")

    p = sub.add_parser("rollup", help="append the statistics of every closed hour since the mark, then advance the ledger")
    common(p, tables=True)
    p.add_argument("--now", help="local clock of the run")
    p.add_argument("--start", help="first hour when the ledger is empty")
    p.add_argument("--step-hours", type=int, help="catch up in runs of this many hours")
    p.set_defaults(run=cmd_rollup)

    p = sub.add_parser("backfill", help="recompute a range of hours and replace it in the statistics table")
    common(p, tables=True)
    p.add_argument("--from", dest="from_hour", required=True)
    p.add_argument("--to", dest="to_hour", required=True)
    p.set_defaults(run=cmd_backfill)

    p = sub.add_parser("dedupe", help="remove statistics rows repeated by retried runs")
    common(p, lake=False, tables=True)
    p.set_defaults(run=cmd_dedupe)

    p = sub.add_parser("ingest-topic", help="stream topic snapshots into the lake")
    common(p, stream=True)
    p.set_defaults(run=cmd_ingest_topic)

    p = sub.add_parser("ingest-files", help="stream dropped text files into the lake, bad lines to quarantine")
    common(p)
    p.add_argument("--landing", required=True)
    p.add_argument("--quarantine", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--trigger", default="5 seconds")
    p.set_defaults(run=cmd_ingest_files)

    p = sub.add_parser("ingest-raw", help="stream accepted snapshot entries into the raw rates table")
    common(p, lake=False, tables=True, stream=True)
    p.add_argument("--quarantine", required=True)
    p.set_defaults(run=cmd_ingest_raw)

    p = sub.add_parser("compact", help="rewrite a lake with at most --max-files files per hour")
    common(p, lake=False)
    p.add_argument("--source", required=True)
    p.add_argument("--target", required=True)
    p.add_argument("--max-files", type=int, default=1)
    p.set_defaults(run=cmd_compact)

    p = sub.add_parser("convert", help="copy a JSON Lines lake into Parquet with the same hour partitions")
    common(p, lake=False)
    p.add_argument("--source", required=True)
    p.add_argument("--target", required=True)
    p.add_argument("--max-files", type=int, default=None)
    p.set_defaults(run=cmd_convert)
    return top


def main(argv: list[str] | None = None, spark=None) -> dict:
    args = parser().parse_args(argv)
    session = spark or build_session(app_name=f"ratestream-{args.command}")
    result = args.run(session, args)
    print(json.dumps(result))
    return result


if __name__ == "__main__":
    main(sys.argv[1:])
