"""Archives and tables that are rewritten while others use them: merging files,
erasing subscribers, failures midway."""

from __future__ import annotations

import datetime as dt
import tempfile
import time

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cellmeter.functions.timecols import in_hours, with_time_partition_columns
from cellmeter.plans import erasure
from cellmeter.plans.hourly import run_hourly_usage
from cellmeter.schemas import ARCHIVED_DEVICE_EVENT, BYTE_TOTALS, TOTAL_KEYS, TYPE_BY_EMAIL, TYPE_BY_USER, USERS
from cellmeter.sinks.batches import BatchTable
from cellmeter.sinks.files import write_hours
from cellmeter.sinks.runs import HourRuns, named
from tests import oracle

UTC = dt.timezone.utc


def land(spark, path, *hours, copies=1):
    """Adds one file per hour and copy; the rows are made up."""
    for k in range(copies):
        rows = [(k, None, f"app{k}", "u", "a", *(h or (None,) * 4)) for h in hours]
        spark.createDataFrame(rows, ARCHIVED_DEVICE_EVENT).coalesce(1).write.mode("append").partitionBy(
            "year", "month", "day", "hour").parquet(path)


@pytest.fixture
def folder(scratch_root):
    return tempfile.mkdtemp(prefix="run-", dir=scratch_root)


TEN, ELEVEN = (2026, 3, 2, 10), (2026, 3, 2, 11)


def test_many_hours_are_selected_at_once(spark):
    rows = spark.createDataFrame([(1969, 12, 31, 23), TEN, ELEVEN, (None,) * 4], "year int, month int, day int, hour int")
    start = time.monotonic()
    chosen = in_hours([-1, None, *range(492347, 512347)])
    assert time.monotonic() - start < 5
    assert {r.hour for r in rows.where(chosen).collect()} == {23, 11, None}
    assert [r.hour for r in rows.where(in_hours([None])).collect()] == [None] and rows.where(in_hours([])).isEmpty()


def test_a_folder_written_as_new_is_not_written_over(spark, folder):
    rows = spark.createDataFrame([(1, None, "app", "u", "a", *TEN)], ARCHIVED_DEVICE_EVENT)
    write_hours(rows, f"{folder}/data", cluster=True, new=True)
    with pytest.raises(AnalysisException):
        write_hours(rows.where("false"), f"{folder}/data", new=True)
    assert spark.read.parquet(f"{folder}/data").count() == 1


def files_of(archive, spark):
    return {r[0] for r in archive.read(spark).select(F.input_file_name()).distinct().collect()}


def test_merged_totals_keep_the_latest_value(spark, folder):
    table = BatchTable(f"{folder}/bytes", BYTE_TOTALS, TOTAL_KEYS)
    at = dt.datetime(2026, 3, 2, 10, 5, tzinfo=UTC)

    def publish(batch, writer, *rows):
        table.write_batch(spark.createDataFrame([(at, i, v, t) for i, v, t in rows], BYTE_TOTALS), writer, batch)

    def content():
        return {(r.id, r.type): r.value for r in table.read(spark).collect()}

    publish(0, "old", ("a", 5, "t"), (None, 7, "t"), ("A ", 1, "t"))
    publish(1, "old", ("b", 2, "t"))
    table.merge(spark)
    publish(0, "new", ("a", 3, "t"), (None, None, "t"))
    expected = {("a", "t"): 3, (None, "t"): None, ("A ", "t"): 1, ("b", "t"): 2}
    assert content() == expected
    table.merge(spark)
    table.merge(spark)
    publish(1, "old", ("b", 2, "t"))  # a batch that ran again after it was merged
    assert content() == expected
    table.remove(spark, F.col("id") == "a")
    assert content() == {k: v for k, v in expected.items() if k != ("a", "t")}
    with pytest.raises(ValueError):
        BatchTable(f"{folder}/rows", BYTE_TOTALS).merge(spark)


@pytest.fixture
def stored(spark, sf001):
    return erasure.stored_copy(spark, sf001)


def test_erased_subscribers_are_gone_everywhere_and_others_stay(spark, stored, monkeypatch):
    archive, results, totals, users = stored
    people = users.read(spark, "users")
    shared = people.groupBy("email").agg(F.count_distinct("id").alias("n")).where("n > 1 and email is not null").select("email")
    one = people.join(shared, "email").agg(F.min("id")).first()[0]  # someone whose email has another owner
    ids = [*erasure.heaviest_subscriber(archive.read(spark)), one, "nobody"]
    theirs = F.coalesce(F.col("id").isin(ids), F.lit(False))
    emails = {r[0] for r in people.where(theirs).select("email").collect()} - {
        r[0] for r in people.where(~theirs).select("email").collect()}
    by_email = (F.col("type") == TYPE_BY_EMAIL) & F.col("id").isin(list(emails))

    def tables():
        return [archive.read(spark), results.historical.read(spark), users.read(spark, "users"),
                results.bytes_hourly.read(spark), totals.read(spark), results.user_quota_limit.read(spark)]

    before = tables()
    gone = [theirs, theirs, theirs, by_email, (F.col("type") == TYPE_BY_USER) & theirs,
            F.coalesce(F.col("email").isin(list(emails)), F.lit(False))]
    expected = [oracle.spark_rows(t.where(~g)) for t, g in zip(before, gone)]
    assert emails and all(not t.where(g).isEmpty() for t, g in list(zip(before, gone))[:5])

    publish, left = HourRuns.publish, [2]

    def fails_later(self, *arguments):
        left[0] -= 1
        if left[0] < 0:
            raise OSError("lost")
        publish(self, *arguments)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(HourRuns, "publish", fails_later)
        erasure.erase(ids, archive, results, totals, users)
    for table, g, rows in zip(tables(), gone, expected):
        assert oracle.spark_rows(table.where(~g)) == rows  # others' rows are all there
    for _ in range(2):
        erasure.erase(ids, archive, results, totals, users)
        assert [oracle.spark_rows(t) for t in tables()] == expected


def test_a_stored_archive_of_many_small_hours_has_few_files(spark, folder):
    hours = [F.col("n"), F.timestamp_seconds(F.col("n") * 3600).alias("timestamp"), F.lit("app").alias("app"),
             F.when(F.col("n") % 100 == 0, "gone").otherwise("stays").alias("id"), F.lit("a").alias("antenna_id")]
    rows = with_time_partition_columns(spark.range(492300, 492600).withColumnRenamed("id", "n").select(*hours)
                                       .withColumnRenamed("n", "bytes"))
    unfiled = spark.createDataFrame([(1, None, "app", None, "a", None, None, None, None)], ARCHIVED_DEVICE_EVENT)
    rows.unionByName(unfiled).write.parquet(f"{folder}/device_archive.parquet")
    spark.createDataFrame([("gone", None, None, None), ("stays", None, None, None)], USERS).write.parquet(
        f"{folder}/user_metadata.parquet")
    archive, *tables = erasure.stored_copy(spark, folder)
    assert len(archive.read(spark).inputFiles()) < 30
    left = oracle.spark_rows(archive.read(spark).where("id IS DISTINCT FROM 'gone'"))
    erasure.erase(["gone"], archive, *tables)
    assert oracle.spark_rows(archive.read(spark)) == left and sum(left.values()) == 298
    assert len(archive.read(spark).inputFiles()) < 30


def test_hourly_runs_after_an_erasure_do_not_bring_anyone_back(spark, stored, sf001):
    archive, results, totals, users = stored
    ids = erasure.heaviest_subscriber(archive.read(spark))
    erasure.erase(ids, archive, results, totals, users)
    before = oracle.spark_rows(results.historical.read(spark))
    run_hourly_usage(archive.read(spark), users.read(spark, "users"), results)
    assert oracle.spark_rows(results.historical.read(spark)) == before


def test_many_small_hours_share_files_and_replaced_rows_can_be_deleted(spark, folder):
    table = HourRuns(folder, {"events": ARCHIVED_DEVICE_EVENT})
    hours = list(range(492346, 492646))
    rows = spark.createDataFrame([(h,) for h in [*hours, None]], "n long").select(
        F.lit(1).cast("long").alias("bytes"), F.timestamp_seconds(F.col("n") * 3600).alias("timestamp"),
        F.lit("app").alias("app"), F.lit("u").alias("id"), F.lit("a").alias("antenna_id"))
    table.publish({"events": with_time_partition_columns(rows)}, named(spark, [*hours, None]))
    first = set(table.read(spark, "events").inputFiles())
    assert len(first) < 30 and table.superseded(spark).isEmpty()
    table.rewrite(spark, [hours[7], None], {"events": lambda rows: rows.where("false")})
    left = oracle.spark_rows(table.read(spark, "events"))
    assert sum(left.values()) == 299
    table.release(spark)
    assert oracle.spark_rows(table.read(spark, "events")) == left
    current = set(table.read(spark, "events").select(F.input_file_name()).distinct().toPandas().iloc[:, 0])
    replaced = {r.file for r in table.superseded(spark).collect()}
    assert replaced and not replaced & current
    assert spark.read.parquet(*current).where(
        F.col("timestamp").isNull() | (F.unix_seconds("timestamp") == hours[7] * 3600)).isEmpty()
