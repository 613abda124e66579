"""Hourly batch metering jobs and their backfills.

A run processes one archived hour, some hours, or all of them. Archive rows can lie
outside the hour that they are filed under, so two archived hours may add to the same
result window. Each run therefore stores what its hours add, filed under those hours,
and readers merge the parts of a window. Running an hour again replaces exactly what
it added before, an hour without archive rows changes nothing, and a backfill needs
no loop over hours.

All results of a run, the historical copy of the archive rows included, become
visible together when its last write is done (``sinks.runs``). The writes do not
depend on each other, so Spark runs them as concurrent jobs. A run that fails is
never seen; running it again is enough.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.functions.timecols import (hour_number, hours_since_epoch, in_hours, window_start,
                                          with_time_partition_columns)
from cellmeter.operators import antennas as ant
from cellmeter.operators import usage
from cellmeter.operators.enrich import enrich_users
from cellmeter.plans.landing import DEVICE_MESSAGES, Landing
from cellmeter.plans.streams import archive_device_stream
from cellmeter.plans.workspace import new_run_folder
from cellmeter.schemas import (ANTENNA_READINGS, ARCHIVED_DEVICE_EVENT, ARCHIVED_TELEMETRY_EVENT, HOUR_PARTITION_COLUMNS,
                               HOURLY_USAGE, QUOTA_BREACHES, TYPE_BY_EMAIL)
from cellmeter.sinks.archive import RewritableArchive
from cellmeter.sinks.files import write_hours
from cellmeter.sinks.jdbc import JdbcTable
from cellmeter.sinks.runs import HourRuns, covered, filed_under, new_rows
from cellmeter.sources.archive import busiest_range, read_device_archive, select_hour, select_hours

#: An instant in one hour, a range of hours (end excluded), hours since the epoch (None: rows filed under no hour), or all.
Hours = str | dt.datetime | tuple[str | dt.datetime | int, str | dt.datetime | int] | list[int | None] | None


class ResultTable:
    """A published table: merges what the archived hours added to it."""

    def __init__(self, runs: HourRuns, part: str, merge: Callable[[DataFrame], DataFrame], time_column: str = "timestamp"):
        self.runs, self.part, self.merge, self.time_column = runs, part, merge, time_column

    def read(self, spark: SparkSession, current: list[str] | None = None) -> DataFrame:
        """The table's rows; tables read with the same ``current`` (``runs.current``) show the same moment."""
        return self.merge(self.runs.read(spark, self.part, current))


class Results:
    """The result tables of a job, and optionally their copies in a database, by table name."""

    def __init__(self, runs: HourRuns, tables: dict[str, ResultTable], relational: dict[str, JdbcTable] | None = None):
        self.runs, self.tables, self.relational = runs, tables, relational or {}

    def publish(self, parts: dict[str, DataFrame], hours: DataFrame) -> None:
        """Replaces what ``hours`` added to the tables by ``parts``; copies changed hours to the database."""
        spark = hours.sparkSession
        changed = self._result_hours(spark, hours) if self.relational else set()
        self.runs.publish(parts, hours)
        if self.relational:
            changed |= self._result_hours(spark, hours)
        for name, copy in self.relational.items():
            table = self.tables[name]
            start = window_start(F.col(table.time_column), 3600)
            rows = table.read(spark).where(F.unix_seconds(start).isin([h * 3600 for h in changed]))
            copy.publish(rows, sorted(changed))

    def _result_hours(self, spark: SparkSession, hours: DataFrame) -> set[int]:
        """The hours, since the epoch, that results filed under ``hours`` belong to: a number each."""
        filed = [r["hour"] for r in hours.select("hour").distinct().collect()]
        found, current = set(), self.runs.current(spark, filed)
        for table in {t.part: t for name, t in self.tables.items() if name in self.relational}.values():
            hour = F.floor(F.unix_seconds(table.time_column) / 3600)
            rows = self.runs.read(spark, table.part, current).select(hour.alias("hour")).distinct()
            found |= {r["hour"] for r in rows.collect()}
        return found


class UsageTables(Results):
    """``bytes_hourly``, ``user_quota_limit`` and ``historical``, the copy of the processed archive rows, under ``root``."""

    def __init__(self, root: str, relational: dict[str, JdbcTable] | None = None):
        runs = HourRuns(root, {"usage": HOURLY_USAGE, "historical": ARCHIVED_DEVICE_EVENT}, "usage_runs")
        self.bytes_hourly = ResultTable(runs, "usage", lambda parts: usage.merge_totals(parts).drop("quota"))
        self.user_quota_limit = ResultTable(runs, "usage", lambda parts: usage.breaches_from_totals(
            usage.merge_totals(parts.where(F.col("type") == TYPE_BY_EMAIL))).select(*QUOTA_BREACHES.fieldNames()))
        self.historical = ResultTable(runs, "historical", lambda rows: rows.select(*ARCHIVED_DEVICE_EVENT.fieldNames()))
        super().__init__(runs, {"bytes_hourly": self.bytes_hourly, "user_quota_limit": self.user_quota_limit,
                                "historical": self.historical}, relational)


class AntennaTables(Results):
    """``antenna_1h_agg``, ``antenna_percent_agg``, ``antenna_errors_agg`` and ``historical_telemetry`` under ``root``."""

    def __init__(self, root: str, relational: dict[str, JdbcTable] | None = None):
        runs = HourRuns(root, {"readings": ANTENNA_READINGS, "historical_telemetry": ARCHIVED_TELEMETRY_EVENT},
                        "antenna_runs")
        self.device_counts = ResultTable(runs, "readings", ant.merged_device_counts, "date")
        self.status_shares = ResultTable(runs, "readings", ant.merged_status_percent, "date")
        self.error_antennas = ResultTable(runs, "readings", ant.merged_error_antennas, "date")
        self.historical = ResultTable(runs, "historical_telemetry",
                                      lambda rows: rows.select(*ARCHIVED_TELEMETRY_EVENT.fieldNames()))
        super().__init__(runs, {"antenna_1h_agg": self.device_counts, "antenna_percent_agg": self.status_shares,
                                "antenna_errors_agg": self.error_antennas, "historical_telemetry": self.historical},
                         relational)


def _hours(archive: DataFrame, hour: Hours) -> DataFrame:
    """The archive rows that a run processes."""
    if hour is None:
        return archive
    if isinstance(hour, list):
        return archive.where(in_hours(hour))
    return select_hours(archive, *hour) if isinstance(hour, tuple) else select_hour(archive, hour)


def _filed(rows: DataFrame) -> DataFrame:
    """The rows filed under an hour: those that a historical copy holds."""
    return rows.dropna(subset=HOUR_PARTITION_COLUMNS)


def run_hourly_usage(archive: DataFrame, users: DataFrame, tables: UsageTables, hour: Hours = None) -> None:
    """Meter the selected hours of the device archive.

    One scan, one join and one aggregation yield all of ``bytes_hourly`` (antenna per
    30 seconds, email and app per hour) and, from the email totals, the quota breaches.
    """
    rows = _hours(archive, hour)
    hours = covered(rows).persist()
    try:
        if not hours.isEmpty():
            totals = usage.byte_totals(enrich_users(rows, users), usage.HOURLY_TOTALS, quota_for=TYPE_BY_EMAIL,
                                       by=HOUR_PARTITION_COLUMNS)
            tables.publish({"usage": totals, "historical": _filed(rows)}, hours)
    finally:
        hours.unpersist()


def run_hourly_antenna(archive: DataFrame, antennas: DataFrame, tables: AntennaTables, hour: Hours = None) -> None:
    """Antenna statistics for the selected hours of the telemetry archive: device
    counts per location, status shares per antenna, error antennas per model and version."""
    rows = _hours(archive, hour)
    hours = covered(rows).persist()
    try:
        if not hours.isEmpty():
            readings = ant.readings_by_antenna(rows, antennas, HOUR_PARTITION_COLUMNS)
            tables.publish({"readings": readings, "historical_telemetry": _filed(rows)}, hours)
    finally:
        hours.unpersist()


def changed_hours(archive: DataFrame, path: str, tables: Results) -> list[int]:
    """Hours of ``archive``, read from ``path``, with files that no finished run has read; a number each.

    Only the partition fields of new files are read. Rows filed under no hour change none.
    """
    rows = new_rows(archive, path, tables.runs.inputs(archive.sparkSession))
    return sorted(hour for hour in filed_under(rows) if hour is not None)


def refresh_usage(spark: SparkSession, path: str, users: DataFrame, tables: UsageTables) -> list[int]:
    """Runs the hourly usage job again for every hour of the device archive at ``path`` that has gained files
    since it last ran, and for no other; returns these hours, since the epoch."""
    archive = read_device_archive(spark, path)
    hours = changed_hours(archive, path, tables)
    if hours:
        run_hourly_usage(archive, users, tables, hours)
    return hours


def withdraw_hours(spark: SparkSession, archive: RewritableArchive, tables: Results, hours: list[int | None]) -> None:
    """Takes the rows filed under ``hours`` back out of ``archive`` and of all ``tables``, without rerunning others.

    Results of the same windows that other archived hours have added stay.
    """
    def nothing(rows: DataFrame) -> DataFrame:
        return rows.where("false")

    archive.rewrite(spark, hours, nothing)
    tables.runs.rewrite(spark, hours, {name: nothing for name in tables.runs.tables})


def archived_chunks(archive: DataFrame, hours_per_run: int, start: str | dt.datetime | None = None,
                    end: str | dt.datetime | None = None) -> list[tuple[int, int]]:
    """Consecutive ranges of ``hours_per_run`` hours (as hours since the
    epoch, end excluded) that hold archived rows, clipped to ``[start, end)``
    when given. Only the populated ranges' numbers reach the driver, so
    stray far-off hours (a device clock in the distant future) add one range
    each rather than every range in between."""
    n = hour_number()
    rows = archive.where(n.isNotNull())
    first = hours_since_epoch(start) if start is not None else None
    stop = hours_since_epoch(end) if end is not None else None
    if first is not None:
        rows = rows.where(n >= F.lit(first))
    if stop is not None:
        rows = rows.where(n < F.lit(stop))
    chunk = F.floor(n / F.lit(hours_per_run)).alias("chunk")
    ids = sorted(r["chunk"] for r in rows.select(chunk).distinct().collect())
    ranges = []
    for c in ids:
        lo, hi = c * hours_per_run, (c + 1) * hours_per_run
        ranges.append((max(lo, first) if first is not None else lo, min(hi, stop) if stop is not None else hi))
    return ranges


def run_in_chunks(run: Callable[..., None], archive: DataFrame, dimension: DataFrame, tables,
                  start: str | dt.datetime | None = None, end: str | dt.datetime | None = None,
                  hours_per_run: int = 24) -> None:
    """Run an hourly job (``run_hourly_usage`` or ``run_hourly_antenna``)
    over the archived hours from ``start``'s up to, not including, ``end``'s
    (every archived hour when both are None), as consecutive ranges of
    ``hours_per_run`` hours.

    Each range is a complete distributed run that reads only its hours'
    partitions, so a backfill over a long archive keeps every job's shuffle
    bounded, and a failed range can be rerun alone (every run replaces whole
    hours). Ranges without archived rows are skipped; the driver only steps
    through the populated ones. Without ``start`` and ``end``, rows filed under
    no hour are a run of their own.
    """
    for lo, hi in archived_chunks(archive, hours_per_run, start, end):
        run(archive, dimension, tables, (lo, hi))
    if start is None and end is None:
        run(archive, dimension, tables, [None])


# Jobs over a landing folder. The hour defaults to the busiest archived hour.

def hourly_partition_scan(spark: SparkSession, landing_dir: str, hour: str | dt.datetime | None = None) -> DataFrame:
    """Device archive rows of one UTC hour, read from that hour's partitions only."""
    archive = Landing(spark, landing_dir).device_archive()
    return select_hour(archive, hour) if hour else select_hours(archive, *busiest_range(archive))


def hourly_telemetry_scan(spark: SparkSession, landing_dir: str, hour: str | dt.datetime | None = None) -> DataFrame:
    """Telemetry archive rows of one UTC hour, read from that hour's partitions only."""
    archive = Landing(spark, landing_dir).telemetry_archive()
    return select_hour(archive, hour) if hour else select_hours(archive, *busiest_range(archive))


def hourly_usage_job(spark: SparkSession, landing_dir: str, hour: str | dt.datetime | None = None) -> DataFrame:
    """Meter one archived hour; returns the rows published to bytes_hourly."""
    t = Landing(spark, landing_dir)
    archive = t.device_archive()
    tables = UsageTables(new_run_folder(spark, "hourly_usage"))
    run_hourly_usage(archive, t.users(), tables, hour or busiest_range(archive))
    return tables.bytes_hourly.read(spark)


def hourly_usage_range(spark: SparkSession, landing_dir: str,
                       hours: tuple[str | dt.datetime, str | dt.datetime] | None = None) -> DataFrame:
    """Meter a range of archived hours in one run, by default the UTC day with
    most rows; returns the rows published to bytes_hourly."""
    t = Landing(spark, landing_dir)
    archive = t.device_archive()
    tables = UsageTables(new_run_folder(spark, "usage_range"))
    run_hourly_usage(archive, t.users(), tables, hours or busiest_range(archive, 24))
    return tables.bytes_hourly.read(spark)


def backfill_usage_hours(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Meter every archived hour in one pass; returns bytes_hourly."""
    t = Landing(spark, landing_dir)
    tables = UsageTables(new_run_folder(spark, "usage_backfill"))
    run_hourly_usage(t.device_archive(), t.users(), tables, None)
    return tables.bytes_hourly.read(spark)


def hourly_antenna_job(spark: SparkSession, landing_dir: str, hour: str | dt.datetime | None = None) -> DataFrame:
    """Antenna statistics for one archived hour; returns the rows published
    to antenna_1h_agg."""
    t = Landing(spark, landing_dir)
    archive = t.telemetry_archive()
    tables = AntennaTables(new_run_folder(spark, "hourly_antenna"))
    run_hourly_antenna(archive, t.antennas(), tables, hour or busiest_range(archive))
    return tables.device_counts.read(spark)


def backfill_antenna_hours(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Antenna statistics for every archived hour in one pass; returns antenna_1h_agg."""
    t = Landing(spark, landing_dir)
    tables = AntennaTables(new_run_folder(spark, "antenna_backfill"))
    run_hourly_antenna(t.telemetry_archive(), t.antennas(), tables, None)
    return tables.device_counts.read(spark)


def withdraw_antenna_hour(spark: SparkSession, landing_dir: str, hour: str | dt.datetime | None = None) -> DataFrame:
    """Antenna statistics for every archived hour, from which one hour's rows are then withdrawn; returns antenna_1h_agg."""
    t, run = Landing(spark, landing_dir), new_run_folder(spark, "withdraw_hour")
    landed = t.telemetry_archive()
    write_hours(landed, f"{run}/data", cluster=True, new=True)
    archive, tables = RewritableArchive(f"{run}/data", f"{run}/rewritten", ARCHIVED_TELEMETRY_EVENT), AntennaTables(run)
    run_hourly_antenna(archive.read(spark), t.antennas(), tables)
    start, end = busiest_range(landed) if hour is None else (hours_since_epoch(hour), hours_since_epoch(hour) + 1)
    withdraw_hours(spark, archive, tables, list(range(start, end)))
    return tables.device_counts.read(spark)


def historical_archive(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Copy every archived hour to a historical folder, each hour replacing
    only itself, then copy the busiest hour again as a rerun would; read the
    folder back. The rerun replaces that hour with the same rows, so every
    archived row appears as often as in the archive."""
    archive = Landing(spark, landing_dir).device_archive()
    folder = f"{new_run_folder(spark, 'historical')}/historical"
    write_hours(_filed(archive), folder, cluster=True)
    write_hours(_hours(archive, busiest_range(archive)), folder)
    return read_device_archive(spark, folder)


def batch_jdbc_sink(spark: SparkSession, landing_dir: str, hour: str | dt.datetime | None = None) -> DataFrame:
    """Publish one hour's quota breaches to user_quota_limit, replacing that
    hour's rows, and read the table back (columns matched by name)."""
    t = Landing(spark, landing_dir)
    archive = t.device_archive()
    table = HourRuns(new_run_folder(spark, "quota_sink"), {"user_quota_limit": QUOTA_BREACHES})
    start = busiest_range(archive)[0] if hour is None else hours_since_epoch(hour)
    seconds = F.unix_seconds("timestamp")
    rows = archive.where((seconds >= start * 3600) & (seconds < (start + 1) * 3600))
    breaches = with_time_partition_columns(usage.quota_breaches(enrich_users(rows, t.users())))
    for _ in range(2):  # the second time must replace the first
        table.publish({"user_quota_limit": breaches}, covered(rows, F.lit(start).cast("long")))
    return table.read(spark, "user_quota_limit").select(*QUOTA_BREACHES.fieldNames())


def archive_then_hourly_usage(spark: SparkSession, landing_dir: str, hour: str | dt.datetime | None = None) -> DataFrame:
    """End to end: the streaming archive of device messages feeds the hourly
    usage job for one hour; returns that hour's bytes_hourly rows."""
    t = Landing(spark, landing_dir)
    run = new_run_folder(spark, "archive_then_hourly")
    archive_device_stream(t.message_stream(DEVICE_MESSAGES), f"{run}/data", f"{run}/checkpoints/archive",
                          available_now=True).awaitTermination()
    archive = read_device_archive(spark, f"{run}/data")
    tables = UsageTables(run)
    run_hourly_usage(archive, t.users(), tables, hour or busiest_range(archive))
    return tables.bytes_hourly.read(spark)
