"""Erasing subscribers from everything that is stored about them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.operators import usage
from cellmeter.operators.enrich import enrich_users
from cellmeter.plans.hourly import UsageTables, run_hourly_usage
from cellmeter.plans.landing import Landing
from cellmeter.plans.workspace import new_run_folder
from cellmeter.schemas import (ARCHIVED_DEVICE_EVENT, BYTE_TOTALS, HOUR_PARTITION_FIELDS, TOTAL_KEYS, TYPE_BY_EMAIL,
                               TYPE_BY_USER, USERS)
from cellmeter.sinks.archive import RewritableArchive
from cellmeter.sinks.batches import BatchTable
from cellmeter.sinks.runs import HourRuns, filed_under, named


def _one_of(column: Column, values: list) -> Column:
    """Whether ``column`` has one of ``values``, compared exactly; a null matches None. Never null itself."""
    found = F.coalesce(column.isin([v for v in values if v is not None]), F.lit(False))
    return found | column.isNull() if None in values else found


def store_users(users: HourRuns, rows: DataFrame) -> None:
    """Replaces the content of the table ``users``, which has no hours, at one moment."""
    unfiled = [F.lit(None).cast(f.dataType).alias(f.name) for f in HOUR_PARTITION_FIELDS]
    users.publish({"users": rows.select(*USERS.fieldNames(), *unfiled)}, named(rows.sparkSession, [None]))


def erase(ids: list[str], archive: RewritableArchive, results: UsageTables, totals: BatchTable, users: HourRuns) -> None:
    """Erases the subscribers with ``ids`` from the event archive, the hourly results with their historical copy,
    the 5-minute totals and the users table.

    Only hours that hold something of theirs are rewritten. Totals per email go when no
    remaining subscriber has that email; totals per antenna and application stay. Each
    table changes at one moment and keeps everybody else's rows, so an erasure that
    fails midway can simply be run again. The users table comes last, since it tells
    which emails are affected. The files from before stay on disk, unread, until
    whoever manages the storage deletes them; the tables list them as ``superseded``.
    Hours can share files: ``release`` on ``archive.runs``, ``results.runs`` and
    ``totals.merged`` first moves other hours' rows out of the files to be deleted.
    """
    spark = SparkSession.active()
    listed = _one_of(F.col("id"), ids)
    people = users.read(spark, "users")
    theirs = people.where(listed).select("email").distinct()
    others = people.where(~listed).select(F.col("email").alias("_email")).distinct()
    alone = theirs.join(others, F.col("email").eqNullSafe(F.col("_email")), "left_anti")
    emails = [r["email"] for r in alone.collect()]  # at most a few for each id
    by_email = (F.col("type") == TYPE_BY_EMAIL) & _one_of(F.col("id"), emails)

    runs = results.runs
    hours = {*filed_under(runs.read(spark, "usage").where(by_email)), *filed_under(runs.read(spark, "historical").where(listed))}
    runs.rewrite(spark, list(hours), {"usage": lambda rows: rows.where(~by_email), "historical": lambda rows: rows.where(~listed)})
    totals.remove(spark, (F.col("type") == TYPE_BY_USER) & listed)
    archive.rewrite(spark, filed_under(archive.read(spark).where(listed)), lambda rows: rows.where(~listed))
    if not people.where(listed).isEmpty():
        store_users(users, people.where(~listed))


def heaviest_subscriber(archive: DataFrame) -> list[str]:
    """The id with most events, as a list; the smallest at a tie, and none for an archive without ids."""
    top = archive.where(F.col("id").isNotNull()).groupBy("id").count().orderBy(F.desc("count"), "id").first()
    return [top["id"]] if top else []


def stored_copy(spark: SparkSession, landing_dir: str) -> tuple[RewritableArchive, UsageTables, BatchTable, HourRuns]:
    """Stores the landed archive and subscribers, with hourly results and 5-minute totals made from them."""
    t, run = Landing(spark, landing_dir), new_run_folder(spark, "subscribers")
    archive = RewritableArchive(f"{run}/data", f"{run}/stored", ARCHIVED_DEVICE_EVENT, hour_folders=False)
    archive.store(t.device_archive())
    results, users = UsageTables(f"{run}/results"), HourRuns(f"{run}/dimensions", {"users": USERS})
    store_users(users, t.users())
    run_hourly_usage(archive.read(spark), t.users(), results)
    totals = BatchTable(f"{run}/bytes", BYTE_TOTALS, TOTAL_KEYS)
    totals.write_batch(usage.byte_totals(enrich_users(archive.read(spark), t.users()), usage.FIVE_MINUTE_TOTALS), "archive", 0)
    return archive, results, totals, users


def erase_subscribers(spark: SparkSession, landing_dir: str, ids: list[str] | None = None) -> DataFrame:
    """The event archive after erasing ``ids``, by default the subscriber with most events, from all stored tables."""
    archive, *tables = stored_copy(spark, landing_dir)
    erase(heaviest_subscriber(archive.read(spark)) if ids is None else ids, archive, *tables)
    return archive.read(spark)


ERASE_SUBSCRIBERS_SQL = """
    SELECT * FROM device_archive WHERE id IS DISTINCT FROM (
        SELECT id FROM device_archive WHERE id IS NOT NULL GROUP BY id ORDER BY count(*) DESC, id LIMIT 1)"""
