"""Command-line entry points for the metering jobs.

    python -m cellmeter hourly-usage --archive s3://…/data --users s3://…/users \\
        --results s3://…/results --hour 2026-03-02T18:00:00Z

or, on a cluster, ``spark-submit --py-files cellmeter.zip cellmeter/__main__.py
hourly-usage …`` with the same arguments.

Every location is an argument; nothing is fixed in code. A relational table is
named as ``jdbc:<url>#<table>``; the database user comes from ``--jdbc-user``
and the password from the environment variable named by
``--jdbc-password-env``, so it never appears in the command line, in logs or
in the parsed arguments. Streaming jobs run until stopped; hourly jobs and
loads return when their writes have committed.
"""

from __future__ import annotations

import argparse
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cellmeter import session as cellmeter_session
from cellmeter.plans import dimensions, hourly, streams
from cellmeter.schemas import ANTENNAS, BYTE_TOTALS, DEVICE_COUNTS, USERS
from cellmeter.sinks.batches import BatchTable
from cellmeter.sinks.jdbc import JdbcTable
from cellmeter.sources import jdbc as jdbc_source
from cellmeter.sources.archive import read_device_archive, read_telemetry_archive
from cellmeter.sources.jdbc import JdbcConnection
from cellmeter.sources.topics import read_landed_topic, read_topic

JDBC_PREFIX = "jdbc:"


def _connection(url: str, args: argparse.Namespace) -> JdbcConnection:
    password = os.environ[args.jdbc_password_env] if args.jdbc_password_env else None
    return JdbcConnection(url, user=args.jdbc_user, password=password, driver=args.jdbc_driver)


def _split_jdbc(location: str) -> tuple[str, str]:
    url, _, table = location.partition("#")
    if not table:
        # The URL is not echoed: it may carry credentials.
        raise ValueError("a relational location is written jdbc:<url>#<table>; no table was given")
    return url, table


def read_dimension(spark: SparkSession, location: str, schema, args: argparse.Namespace) -> DataFrame:
    """A dimension from a Parquet folder, a catalog table (``table:<name>``,
    such as a bucketed copy) or a relational table (``jdbc:<url>#<table>``)."""
    if location.startswith(JDBC_PREFIX):
        url, table = _split_jdbc(location)
        return jdbc_source.read_table(spark, _connection(url, args), table, schema=schema)
    if location.startswith("table:"):
        return spark.table(location[len("table:"):])
    return spark.read.schema(schema).parquet(location)


def _stream_table(spark: SparkSession, location: str, schema, keys: list[str], args: argparse.Namespace):
    """A replay-safe micro-batch table: a Parquet folder or a relational table."""
    if location.startswith(JDBC_PREFIX):
        url, table = _split_jdbc(location)
        return JdbcTable(spark, _connection(url, args), table, keys)
    return BatchTable(location, schema, keys, "timestamp" if "timestamp" in keys else "date")


def _messages(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Broker records from the Kafka topic, or replayed from a folder where
    they were landed as Parquet (such as by a connector copying the topic)."""
    if args.landed_topic:
        return read_landed_topic(spark, args.landed_topic,
                                 max_files_per_trigger=args.max_files_per_trigger)
    if not (args.bootstrap_servers and args.topic):
        raise ValueError("give --bootstrap-servers and --topic, or --landed-topic")
    options = {"maxOffsetsPerTrigger": str(args.max_offsets_per_trigger)} if args.max_offsets_per_trigger else {}
    return read_topic(spark, args.bootstrap_servers, args.topic, args.starting_offsets, **options)


def _run_streams(spark: SparkSession, queries, available_now: bool) -> None:
    """Wait for the job's queries: until all have drained what was available
    (``available_now``), or until one stops, which stops the others."""
    if available_now:
        streams.drain(queries)
        return
    try:
        spark.streams.awaitAnyTermination()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")


def stream_usage(spark: SparkSession, args: argparse.Namespace) -> None:
    users = read_dimension(spark, args.users, USERS, args)
    table = _stream_table(spark, args.bytes_table, BYTE_TOTALS, ["timestamp", "id", "type"], args)
    queries = streams.start_usage_stream(_messages(spark, args), users, args.archive, table, args.checkpoints,
                                         available_now=args.available_now, processing_time=args.trigger,
                                         salt_buckets=args.salt_buckets, max_event_lead=args.max_event_lead)
    _run_streams(spark, queries, args.available_now)


def stream_antenna(spark: SparkSession, args: argparse.Namespace) -> None:
    antennas = read_dimension(spark, args.antennas, ANTENNAS, args)
    table = _stream_table(spark, args.counts_table, DEVICE_COUNTS, ["location", "date"], args)
    queries = streams.start_antenna_stream(_messages(spark, args), antennas, args.archive, table,
                                           args.checkpoints, available_now=args.available_now,
                                           processing_time=args.trigger, salt_buckets=args.salt_buckets)
    _run_streams(spark, queries, args.available_now)


def _selected_hours(args: argparse.Namespace):
    if args.all_hours:
        return None
    if args.hours:
        return tuple(args.hours)
    return args.hour


def _relational(spark: SparkSession, args: argparse.Namespace, tables: dict[str, tuple[list[str], str]]) -> dict[str, JdbcTable]:
    """The database copies of the result tables, given by name with their keys and time column."""
    if not args.copy_to:
        return {}
    conn = _connection(args.copy_to, args)
    return {name: JdbcTable(spark, conn, name, keys, time_column) for name, (keys, time_column) in tables.items()}


def usage_tables(spark: SparkSession, args: argparse.Namespace) -> hourly.UsageTables:
    """Result tables under a folder; with ``--copy-to``, ``bytes_hourly`` and ``user_quota_limit`` in a database too."""
    return hourly.UsageTables(args.results, _relational(spark, args, {
        "bytes_hourly": (["timestamp", "id", "type"], "timestamp"),
        "user_quota_limit": (["timestamp", "email"], "timestamp")}))


def antenna_tables(spark: SparkSession, args: argparse.Namespace) -> hourly.AntennaTables:
    """Result tables under a folder; with ``--copy-to``, the three statistics in a database too."""
    return hourly.AntennaTables(args.results, _relational(spark, args, {
        "antenna_1h_agg": (["location", "date"], "date"), "antenna_percent_agg": (["date", "id"], "date"),
        "antenna_errors_agg": (["model", "version", "date"], "date")}))


def _run_hourly(run, archive: DataFrame, dimension: DataFrame, tables, args: argparse.Namespace) -> None:
    """One run over the selected hours, or consecutive runs of
    ``--hours-per-run`` hours each over a range or the whole archive."""
    selected = _selected_hours(args)
    if args.hours_per_run and not isinstance(selected, str):
        start, end = selected if selected else (None, None)
        hourly.run_in_chunks(run, archive, dimension, tables, start, end, hours_per_run=args.hours_per_run)
        return
    run(archive, dimension, tables, selected)


def hourly_usage(spark: SparkSession, args: argparse.Namespace) -> None:
    users = read_dimension(spark, args.users, USERS, args)
    if args.changed_hours:
        hourly.refresh_usage(spark, args.archive, users, usage_tables(spark, args))
        return
    archive = read_device_archive(spark, args.archive)
    _run_hourly(hourly.run_hourly_usage, archive, users, usage_tables(spark, args), args)


def hourly_antenna(spark: SparkSession, args: argparse.Namespace) -> None:
    archive = read_telemetry_archive(spark, args.archive)
    antennas = read_dimension(spark, args.antennas, ANTENNAS, args)
    _run_hourly(hourly.run_hourly_antenna, archive, antennas, antenna_tables(spark, args), args)


def load_dimension(spark: SparkSession, args: argparse.Namespace) -> None:
    schema = USERS if args.kind == "users" else ANTENNAS
    rows = read_dimension(spark, args.source, schema, args)
    target = args.target
    if target.startswith(JDBC_PREFIX):
        url, table = _split_jdbc(target)
        target = (_connection(url, args), table)
    bucketed = None
    if args.bucketed_as:
        name, _, buckets = args.bucketed_as.partition(":")
        bucketed = (name, int(buckets))
    dimensions.load_dimension(rows, target, args.quarantine, bucketed_as=bucketed)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="cellmeter", description="Mobile-network usage metering jobs on Spark.")
    p.add_argument("--shuffle-partitions", type=int, help="shuffle (and new streams' state) partitions")
    p.add_argument("--jdbc-user", help="database user for jdbc: locations")
    p.add_argument("--jdbc-password-env", help="name of the environment variable holding the database password")
    p.add_argument("--jdbc-driver", help="JDBC driver class, when the URL does not select one")
    sub = p.add_subparsers(dest="job", required=True)

    def topic_args(s):
        s.add_argument("--bootstrap-servers", help="Kafka brokers")
        s.add_argument("--topic", help="Kafka topic")
        s.add_argument("--starting-offsets", default="latest", help="where a new query starts (default latest)")
        s.add_argument("--max-offsets-per-trigger", type=int, help="bound on records per micro-batch")
        s.add_argument("--landed-topic", help="instead of Kafka, replay broker records landed as Parquet here")
        s.add_argument("--max-files-per-trigger", type=int, help="bound on landed files per micro-batch")
        s.add_argument("--archive", required=True, help="folder of the hourly archive")
        s.add_argument("--checkpoints", required=True, help="shared folder for the queries' checkpoints")
        when = s.add_mutually_exclusive_group()
        when.add_argument("--trigger", help="processing-time trigger, such as '10 seconds'")
        when.add_argument("--available-now", action="store_true",
                          help="process what is available, then stop")

    s = sub.add_parser("stream-usage", help="archive device messages; 5-minute byte totals to the bytes table")
    topic_args(s)
    s.add_argument("--users", required=True, help="Parquet folder, table:<name> or jdbc:<url>#<table>")
    s.add_argument("--bytes-table", required=True, help="Parquet folder or jdbc:<url>#<table>")
    s.add_argument("--salt-buckets", type=int, help="spread a heavy user's events over this many tasks")
    s.add_argument("--max-event-lead", help="keep events stamped further ahead of broker time out of the totals")
    s.set_defaults(run=stream_usage)

    s = sub.add_parser("stream-antenna", help="archive telemetry; 5-minute device counts per location")
    topic_args(s)
    s.add_argument("--antennas", required=True, help="Parquet folder, table:<name> or jdbc:<url>#<table>")
    s.add_argument("--counts-table", required=True, help="Parquet folder or jdbc:<url>#<table>")
    s.add_argument("--salt-buckets", type=int, help="spread a busy antenna's readings over this many tasks")
    s.set_defaults(run=stream_antenna)

    for name, dim, run, what in [("hourly-usage", "--users", hourly_usage, "usage totals and quota breaches"),
                                 ("hourly-antenna", "--antennas", hourly_antenna, "antenna statistics")]:
        s = sub.add_parser(name, help=f"{what} for one archived hour, or every hour")
        s.add_argument("--archive", required=True, help="folder of the hourly archive")
        s.add_argument(dim, required=True, help="Parquet folder, table:<name> or jdbc:<url>#<table>")
        s.add_argument("--results", required=True, help="folder of the result tables and the historical copy")
        s.add_argument("--copy-to", metavar="jdbc:URL", help="database that gets a copy of the result tables")
        which = s.add_mutually_exclusive_group(required=True)
        which.add_argument("--hour", help="an instant in the hour, with any UTC offset")
        which.add_argument("--hours", nargs=2, metavar=("START", "END"),
                           help="the hours from START's up to, not including, END's")
        which.add_argument("--all-hours", action="store_true", help="every archived hour (a backfill)")
        if name == "hourly-usage":
            which.add_argument("--changed-hours", action="store_true",
                               help="the hours whose archive has gained files since they were last run")
        s.add_argument("--hours-per-run", type=int,
                       help="with --hours or --all-hours, process the hours in consecutive runs of this many")
        s.set_defaults(run=run)

    s = sub.add_parser("load-dimension", help="validated replace of the users or antennas table")
    s.add_argument("--kind", choices=["users", "antennas"], required=True)
    s.add_argument("--source", required=True, help="Parquet folder, table:<name> or jdbc:<url>#<table>")
    s.add_argument("--target", required=True, help="Parquet folder or jdbc:<url>#<table>")
    s.add_argument("--quarantine", required=True, help="folder for rejected rows and their reason")
    s.add_argument("--bucketed-as", help="NAME:BUCKETS to store a Parquet target bucketed by id")
    s.set_defaults(run=load_dimension)
    return p


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse ``argv`` and run the job, in ``spark`` or a session built with
    the recommended settings."""
    args = parser().parse_args(argv)
    if spark is None:
        builder = SparkSession.builder.appName(f"cellmeter-{args.job}")
        for key, value in cellmeter_session.settings(args.shuffle_partitions).items():
            builder = builder.config(key, value)
        spark = builder.getOrCreate()
    args.run(spark, args)
