"""Hourly jobs: partition pruning, idempotent reruns, coexisting hours, empty
hours, and backfills; plus a check that plans stay free of Python code."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from cellmeter.plans import hourly
from cellmeter.plans.landing import Landing
from cellmeter.schemas import ANTENNAS, ARCHIVED_TELEMETRY_EVENT, HOUR_PARTITION_COLUMNS
from cellmeter.sinks import runs
from cellmeter.sinks.files import write_hours
from cellmeter.sinks.runs import run_concurrently
from cellmeter.sources.archive import read_device_archive, select_hour
from tests import oracle
from tests.oracle import busiest_hour

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def partitioned(spark, sf01, scratch_root):
    """The sf0.01 device archive laid out as hour partitions."""
    path = tempfile.mkdtemp(prefix="run-", dir=scratch_root) + "/data"
    archive = Landing(spark, sf01).device_archive()
    keys = [F.col(c).isNotNull() for c in HOUR_PARTITION_COLUMNS]
    write_hours(archive.where(keys[0] & keys[1] & keys[2] & keys[3]), path)
    return path


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hour_scan_reads_only_its_partitions(spark, sf01, partitioned):
    archive = read_device_archive(spark, partitioned)
    hour = busiest_hour(archive)
    scan = select_hour(archive, hour.astimezone(dt.timezone(dt.timedelta(hours=2))).isoformat())
    plan = plan_of(scan)
    assert "PartitionFilters: [isnotnull(year" in plan and f"(hour#" in plan
    flat = select_hour(Landing(spark, sf01).device_archive(), hour)
    assert oracle.spark_rows(scan) == oracle.spark_rows(flat.select(*scan.columns))


def tables_rows(spark, tables):
    return (oracle.spark_rows(tables.bytes_hourly.read(spark)), oracle.spark_rows(tables.user_quota_limit.read(spark)),
            oracle.spark_rows(tables.historical.read(spark)))


def test_rerun_two_hours_and_empty_hour(spark, sf01, partitioned, scratch_root):
    t = Landing(spark, sf01)
    archive = read_device_archive(spark, partitioned)
    users = t.users()
    tables = hourly.UsageTables(tempfile.mkdtemp(prefix="run-", dir=scratch_root))
    h1 = busiest_hour(archive)
    h2 = h1 - dt.timedelta(hours=1)
    hourly.run_hourly_usage(archive, users, tables, h1)
    once = tables_rows(spark, tables)
    hourly.run_hourly_usage(archive, users, tables, h1)
    assert tables_rows(spark, tables) == once
    hourly.run_hourly_usage(archive, users, tables, h2)
    both = tables_rows(spark, tables)
    assert all(sum(b.values()) > sum(o.values()) for b, o in zip(both, once))
    assert both[2] == oracle.spark_rows(archive.where(
        F.make_timestamp("year", "month", "day", "hour", F.lit(0), F.lit(0)).isin(
            h1.replace(tzinfo=None), h2.replace(tzinfo=None))))
    hourly.run_hourly_usage(archive, users, tables, dt.datetime(1999, 1, 1, tzinfo=UTC))
    assert tables_rows(spark, tables) == both


def test_quota_sink_rewrite_replaces_the_hour(spark, sf01):
    once = oracle.spark_rows(hourly.batch_jdbc_sink(spark, sf01))
    assert once and max(once.values()) == 1


def antenna_rows(spark, tables):
    return tuple(oracle.spark_rows(t.read(spark)) for t in
                 (tables.device_counts, tables.status_shares, tables.error_antennas)) + (
        oracle.spark_rows(tables.historical.read(spark)),)


def test_concurrent_writes_finish_before_a_failure_is_raised():
    import threading

    import pytest

    done = threading.Event()

    def slow():
        threading.Event().wait(0.2)
        done.set()

    def failing():
        raise ValueError("write failed")

    with pytest.raises(ValueError, match="write failed"):
        run_concurrently(failing, slow)
    assert done.is_set()


def test_an_hour_range_equals_one_run_per_hour(spark, sf01, partitioned, scratch_root):
    from cellmeter.sources.archive import select_hours

    t = Landing(spark, sf01)
    archive = read_device_archive(spark, partitioned)
    start = busiest_hour(archive) - dt.timedelta(hours=2)
    end = start + dt.timedelta(hours=5)
    ranged = hourly.UsageTables(tempfile.mkdtemp(prefix="run-", dir=scratch_root))
    hourly.run_hourly_usage(archive, t.users(), ranged, (start.isoformat(), end.isoformat()))
    single = hourly.UsageTables(tempfile.mkdtemp(prefix="run-", dir=scratch_root))
    for k in range(5):
        hourly.run_hourly_usage(archive, t.users(), single, start + dt.timedelta(hours=k))
    assert tables_rows(spark, ranged) == tables_rows(spark, single)
    assert len(tables_rows(spark, ranged)[2]) > 0
    plan = select_hours(archive, start, end)._jdf.queryExecution().executedPlan().toString()
    # The whole range is a partition filter: no filter is left to run over
    # the rows read.
    assert "PartitionFilters: [isnotnull(year" in plan and "Filter (" not in plan


def test_rerun_after_a_quota_raise_removes_the_hours_old_breaches(spark, sf01, partitioned, scratch_root):
    t = Landing(spark, sf01)
    archive = read_device_archive(spark, partitioned)
    tables = hourly.UsageTables(tempfile.mkdtemp(prefix="run-", dir=scratch_root))
    h1 = busiest_hour(archive)
    h2 = h1 + dt.timedelta(hours=1)
    hourly.run_hourly_usage(archive, t.users(), tables, h1)
    hourly.run_hourly_usage(archive, t.users(), tables, h2)
    before = tables.user_quota_limit.read(spark)
    h2_micros = int(h2.timestamp()) * 1_000_000
    hours_before = {r[0] for r in before.select(F.unix_micros("timestamp")).distinct().collect()}
    assert len(hours_before) == 2
    h2_rows = oracle.spark_rows(before.where(F.unix_micros("timestamp") == h2_micros))
    # Every subscriber's allowance raised above any hour's usage: the rerun of
    # h1 finds no breach, and h1's old breaches must go while h2's stay.
    raised = t.users().withColumn("quota", F.lit(10 ** 18).cast("bigint"))
    hourly.run_hourly_usage(archive, raised, tables, h1)
    after = tables.user_quota_limit.read(spark)
    assert {r[0] for r in after.select(F.unix_micros("timestamp")).distinct().collect()} == {h2_micros}
    assert oracle.spark_rows(after) == h2_rows
    totals = tables.bytes_hourly.read(spark)
    assert totals.where(F.unix_micros("timestamp") >= int(h1.timestamp()) * 1_000_000).count() > 0


def test_hour_ranges_cross_day_and_month_edges_and_skip_null_partitions(spark):
    from cellmeter.schemas import ARCHIVED_DEVICE_EVENT
    from cellmeter.sources.archive import select_hours

    # Made-up archive rows: only the partition fields matter here.
    parts = [(2026, 2, 28, 22), (2026, 2, 28, 23), (2026, 3, 1, 0), (2026, 3, 1, 1), (2026, 3, 1, 2),
             (None, 3, 1, 0), (2026, None, 1, 0), (2027, 2, 28, 23)]
    archive = spark.createDataFrame([(1, None, "chat", "u", "a", y, m, d, h) for y, m, d, h in parts],
                                    ARCHIVED_DEVICE_EVENT)
    # From 23:00 on 28 February up to, not including, 02:00 UTC on 1 March,
    # the end given with a +01:00 offset.
    got = sorted((r["month"], r["day"], r["hour"]) for r in
                 select_hours(archive, "2026-02-28T23:30:00Z", "2026-03-01T03:00:00+01:00").collect())
    assert got == [(2, 28, 23), (3, 1, 0), (3, 1, 1)]


def test_a_backfill_in_chunks_equals_one_run_over_the_range(spark, sf01, partitioned, scratch_root):
    t = Landing(spark, sf01)
    archive = read_device_archive(spark, partitioned)
    start = busiest_hour(archive) - dt.timedelta(hours=3)
    end = start + dt.timedelta(hours=7)
    whole = hourly.UsageTables(tempfile.mkdtemp(prefix="run-", dir=scratch_root))
    hourly.run_hourly_usage(archive, t.users(), whole, (start, end))
    chunked = hourly.UsageTables(tempfile.mkdtemp(prefix="run-", dir=scratch_root))
    hourly.run_in_chunks(hourly.run_hourly_usage, archive, t.users(), chunked, start, end, hours_per_run=3)
    assert tables_rows(spark, chunked) == tables_rows(spark, whole)


def test_a_whole_backfill_in_chunks_equals_one_pass(spark, sf01, partitioned, scratch_root):
    # The archive also holds hours near the year 58,000: only populated
    # ranges are run, so the chunks do not step through the years between.
    t = Landing(spark, sf01)
    archive = read_device_archive(spark, partitioned)
    chunks = hourly.archived_chunks(archive, 24)
    populated = archive.select(*HOUR_PARTITION_COLUMNS).distinct().count()
    assert len(chunks) <= populated and chunks == sorted(chunks)
    whole = hourly.UsageTables(tempfile.mkdtemp(prefix="run-", dir=scratch_root))
    hourly.run_hourly_usage(archive, t.users(), whole, None)
    chunked = hourly.UsageTables(tempfile.mkdtemp(prefix="run-", dir=scratch_root))
    hourly.run_in_chunks(hourly.run_hourly_usage, archive, t.users(), chunked, hours_per_run=24 * 7)
    assert tables_rows(spark, chunked) == tables_rows(spark, whole)


def test_empty_archives_and_far_hours(spark, landing_copy):
    empty, far = landing_copy("false"), landing_copy("year > 9999")
    for folder in (empty, far):
        for query in (hourly.hourly_partition_scan, hourly.hourly_telemetry_scan, hourly.hourly_usage_job,
                      hourly.hourly_antenna_job, hourly.batch_jdbc_sink, hourly.hourly_usage_range):
            assert query(spark, folder).count() >= 0
    assert hourly.hourly_partition_scan(spark, empty).count() == 0
    assert hourly.hourly_partition_scan(spark, far).count() > 0


def test_both_hourly_jobs_keep_their_historical_copies(spark, sf01, scratch_root):
    t = Landing(spark, sf01)
    root = tempfile.mkdtemp(prefix="run-", dir=scratch_root)
    usage_out, antenna_out = hourly.UsageTables(root), hourly.AntennaTables(root)
    hour = busiest_hour(t.device_archive())
    hourly.run_hourly_usage(t.device_archive(), t.users(), usage_out, hour)
    before = usage_out.historical.read(spark).count()
    hourly.run_hourly_antenna(t.telemetry_archive(), t.antennas(), antenna_out, hour)
    assert usage_out.historical.read(spark).count() == before > 0
    assert antenna_out.historical.read(spark).count() == select_hour(t.telemetry_archive(), hour).count()


@pytest.fixture
def landing_copy(spark, sf01, scratch_root):
    """Copies the archives' rows that meet a condition, and the dimensions."""
    def copy(condition):
        root = tempfile.mkdtemp(prefix="run-", dir=scratch_root)
        for name in ("device_archive", "telemetry_archive"):
            spark.read.parquet(f"{sf01}/{name}.parquet").where(condition).write.parquet(f"{root}/{name}.parquet")
        for name in ("user_metadata", "antenna_metadata"):
            spark.read.parquet(f"{sf01}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
        return root
    return copy


@pytest.fixture
def misfiled(spark):
    """A made-up telemetry archive in which rows filed under one hour were read in another, or under none."""
    def row(minute, antenna, metric, value, filed):
        at = dt.datetime(2026, 3, 2, 10, tzinfo=UTC) + dt.timedelta(minutes=minute)
        return at, antenna, metric, value, *(filed or (None,) * 4)

    ten, eleven, twelve = ((2026, 3, 2, h) for h in (10, 11, 12))
    rows = [row(5, "a", "devices_count", 4, ten), row(9, "a", "devices_count", 7, eleven),
            row(70, "a", "devices_count", 1, eleven), row(75, "b", "devices_count", None, ten),
            row(20, "a", "status", 1, ten), row(25, "a", "status", -1, eleven), row(80, "b", "status", -1, None),
            row(30, "a", "devices_count", 2, None), row(130, "b", "status", 0, twelve)]
    antennas = [("a", "m1", "1", "x"), ("b", "m1", "1", "y"), ("b", "m2", "1", "x")]
    return spark.createDataFrame(rows, ARCHIVED_TELEMETRY_EVENT), spark.createDataFrame(antennas, ANTENNAS)


def test_rerunning_any_hour_changes_no_antenna_table(spark, misfiled, scratch_root):
    archive, antennas = misfiled
    tables = hourly.AntennaTables(tempfile.mkdtemp(prefix="run-", dir=scratch_root))
    for hour in ([None], "2026-03-02T12:00Z", "2026-03-02T10:00Z", "2026-03-02T11:00Z"):
        hourly.run_hourly_antenna(archive, antennas, tables, hour)
    rows = antenna_rows(spark, tables)
    ten, eleven = (int(dt.datetime(2026, 3, 2, h, tzinfo=UTC).timestamp()) * 1_000_000 for h in (10, 11))
    # means over all partitions: (4 + 7 + 2) / 3 at x; b's null count at 11 is a row without values
    assert set(rows[0]) == {("x", ten, 4, 7, 2), ("x", eleven, 1, 1, 1), ("y", eleven, None, None, None)}
    assert ("m1", "1", 1, ten) in rows[2] and (ten, "a", 50.0, 0.0, 50.0) in rows[1]
    for hour in ("2026-03-02T10:00Z", "2026-03-02T11:00Z", "2026-03-02T12:00Z", [None], None):
        hourly.run_hourly_antenna(archive, antennas, tables, hour)
        assert antenna_rows(spark, tables) == rows
    whole = hourly.AntennaTables(tempfile.mkdtemp(prefix="run-", dir=scratch_root))
    hourly.run_in_chunks(hourly.run_hourly_antenna, archive, antennas, whole, hours_per_run=2)
    assert antenna_rows(spark, whole) == rows


def test_a_run_that_breaks_off_is_never_seen(spark, sf01, partitioned, scratch_root, monkeypatch):
    t = Landing(spark, sf01)
    archive = read_device_archive(spark, partitioned)
    hour = busiest_hour(archive)
    early = archive.where(F.col("timestamp") < F.lit(hour + dt.timedelta(minutes=30)))
    tables = hourly.UsageTables(tempfile.mkdtemp(prefix="run-", dir=scratch_root))
    hourly.run_hourly_usage(early, t.users(), tables, hour)
    first = tables_rows(spark, tables)
    write = runs.write_clustered
    for broken in tables.runs.tables:  # whichever of the writes fails
        with monkeypatch.context() as patch:
            def fail(rows, path):
                if f"/{broken}/" in path:
                    raise OSError("disk full")
                write(rows, path)
            patch.setattr(runs, "write_clustered", fail)
            with pytest.raises(OSError):
                hourly.run_hourly_usage(archive, t.users(), tables, hour)
        assert tables_rows(spark, tables) == first
    hourly.run_hourly_usage(archive, t.users(), tables, hour)
    clean = hourly.UsageTables(tempfile.mkdtemp(prefix="run-", dir=scratch_root))
    hourly.run_hourly_usage(archive, t.users(), clean, hour)
    assert tables_rows(spark, tables) == tables_rows(spark, clean) != first
    assert tables.runs.superseded(spark).count() > 0 == clean.runs.superseded(spark).count()


def test_readers_keep_the_moment_they_started_at(spark, misfiled, scratch_root):
    archive, antennas = misfiled
    tables = hourly.AntennaTables(tempfile.mkdtemp(prefix="run-", dir=scratch_root))
    hourly.run_hourly_antenna(archive, antennas, tables)
    before, moment = antenna_rows(spark, tables), tables.runs.current(spark)
    hourly.run_hourly_antenna(archive.where("id = 'b'"), antennas, tables)
    assert oracle.spark_rows(tables.device_counts.read(spark, moment)) == before[0] != antenna_rows(spark, tables)[0]
