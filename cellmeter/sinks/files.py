"""Parquet folders partitioned by UTC hour.

Writes use dynamic partition overwrite: a write replaces exactly the hours
present in its rows and leaves every other hour alone, so re-running an hour
is idempotent and an empty write erases nothing. Spark's commit protocol makes
each task's files visible only once the job commits, and a lost executor's
tasks are simply re-run.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellmeter.schemas import HOUR_PARTITION_COLUMNS


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``; empty if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def cluster_by_hour(rows: DataFrame) -> DataFrame:
    """Group rows of one hour into few tasks before a partitioned write.

    The ``rebalance`` hint shuffles by the hour columns; adaptive execution
    then merges small hours into one task and splits a large hour into tasks
    of the advisory partition size, so each hour gets a few files of
    reasonable size instead of one small file per upstream task.
    """
    return rows.hint("rebalance", *HOUR_PARTITION_COLUMNS)


def write_hours(rows: DataFrame, path: str, cluster: bool = False, new: bool = False) -> None:
    """Write rows that carry ``year, month, day, hour`` under
    ``path/year=/month=/day=/hour=``, replacing only the hours they hold.

    Set ``cluster`` when the rows span many hours in no particular order
    (such as a backfill); rows of a single hour, or rows already laid out in
    time order, are written as they are, without a shuffle.

    Set ``new`` for a folder that does not exist yet. It has no hours to replace, so
    the driver need not move the files into place hour by hour.
    """
    if cluster:
        rows = cluster_by_hour(rows)
    if new:
        rows.write.partitionBy(*HOUR_PARTITION_COLUMNS).parquet(path)
        return
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*HOUR_PARTITION_COLUMNS).parquet(path))


def write_quarantine(rows: DataFrame, path: str) -> None:
    """Append rejected rows, with their reason, to a quarantine folder
    partitioned by reason."""
    rows.write.mode("append").partitionBy("reason").parquet(path)
