"""Readers of the hourly-partitioned Parquet archives.

An archive is laid out as ``<root>/year=/month=/day=/hour=`` (UTC fields of the
event time). Selecting an hour is an equality on the four partition columns, so
Spark lists and reads only that hour's directories (``PartitionFilters``); on a
single flat file the same predicate is pushed into the Parquet reader
(``PushedFilters``) and skips row groups by their statistics.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellmeter.functions.timecols import hour_number, hour_predicate, hour_range_predicate, to_utc_hour
from cellmeter.schemas import ARCHIVED_DEVICE_EVENT, ARCHIVED_TELEMETRY_EVENT, HOUR_PARTITION_COLUMNS


def read_archive(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The whole archive at ``path`` with a fixed schema.

    The explicit schema avoids footer inference and works on an empty folder.
    ``path`` may be a partitioned folder or a single Parquet file.
    """
    return spark.read.schema(schema).parquet(path)


def read_device_archive(spark: SparkSession, path: str) -> DataFrame:
    return read_archive(spark, path, ARCHIVED_DEVICE_EVENT)


def read_telemetry_archive(spark: SparkSession, path: str) -> DataFrame:
    return read_archive(spark, path, ARCHIVED_TELEMETRY_EVENT)


def select_hour(archive: DataFrame, hour: str | dt.datetime) -> DataFrame:
    """Rows of one calendar hour; the instant's offset is honoured and its
    minutes and seconds ignored. Rows with null partition fields never match."""
    return archive.where(hour_predicate(to_utc_hour(hour)))


def select_hours(archive: DataFrame, start: str | dt.datetime | int, end: str | dt.datetime | int) -> DataFrame:
    """Rows of the calendar hours from the one holding ``start`` up to, not
    including, the one holding ``end`` (instants, or hours since the epoch,
    which also reach years beyond 9999). The condition is on the partition
    columns only, so a partitioned archive lists only those hours' folders."""
    return archive.where(hour_range_predicate(start, end))


def busiest_range(archive: DataFrame, hours: int = 1) -> tuple[int, int]:
    """The calendar range of ``hours`` hours (24 for a UTC day) with most archive
    rows, as hours since the epoch, end excluded; ties to the earliest. An empty
    archive gives an empty range. Hours beyond the year 9999 count like others."""
    n = hour_number()
    row = (archive.where(n.isNotNull()).groupBy(F.floor(n / F.lit(hours)).alias("range")).count()
           .orderBy(F.col("count").desc(), "range").first())
    return (row["range"] * hours, (row["range"] + 1) * hours) if row else (0, 0)
