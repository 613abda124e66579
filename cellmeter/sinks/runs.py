"""Tables whose hours are replaced together, and readers that never see half a replacement.

Every run writes its rows to a folder of its own in each table, ``<table>/run=<id>``, and
at the end one small file that names the hours it covers. For each hour, readers take
the rows of the latest run that has such a file. So an hour's tables change at one
moment, a run that fails midway is never seen, and running an hour again replaces it,
also when the new result is empty. An hour is the one that rows are filed under; rows
with a null partition field count as one hour of their own.

Hours share a run's files, sorted by hour, so their number follows the size of the
rows: devices with wrong clocks leave thousands of hours with a row or two each.

The file also names the input files that each hour was made from. That tells later
runs what has arrived since.

Rows of earlier runs stay on disk, unread; ``superseded`` lists the files that hold
nothing else, so that whoever manages the storage can delete them once no reader uses
them any more. ``release`` first moves current rows out of files that hold both.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellmeter.functions.timecols import hour_number
from cellmeter.schemas import HOUR_PARTITION_COLUMNS, HOUR_PARTITION_FIELDS
from cellmeter.sinks.files import cluster_by_hour, read_table

#: ``hour`` counts hours since the epoch and is null for rows filed under none; ``number`` orders the runs.
COVERED = T.StructType([T.StructField("hour", T.LongType()), T.StructField("input", T.StringType()),
                        T.StructField("number", T.LongType()), T.StructField("run", T.StringType())])


def run_concurrently(*writes: Callable[[], None]) -> None:
    """Run independent writes as concurrent Spark jobs and wait for all of
    them; the first failure is raised once every write has finished."""
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        futures = [pool.submit(w) for w in writes]
    errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        raise errors[0]


def covered(rows: DataFrame, hour: Column | None = None) -> DataFrame:
    """The hours that ``rows``, read from files, are filed under (or ``hour``), each with the files that hold them."""
    return rows.select((hour_number() if hour is None else hour).alias("hour"), F.input_file_name().alias("input")).distinct()


def named(spark: SparkSession, hours: list[int | None]) -> DataFrame:
    """``hours``, as ``covered`` gives them, without any files."""
    return spark.createDataFrame([(hour, "") for hour in hours], "hour long, input string")


def filed_under(rows: DataFrame) -> list[int | None]:
    """The hours that ``rows`` are filed under, since the epoch; None stands for none. A number for each hour."""
    return [r["hour"] for r in rows.select(hour_number().alias("hour")).distinct().collect()]


def new_rows(landed: DataFrame, path: str, read: DataFrame) -> DataFrame:
    """The rows of those files of ``landed``, a table read from ``path``, that are not among the ``read`` inputs.

    Only the new files' names reach the driver, where Spark keeps the names of all files of a table anyway.
    """
    spark, files = landed.sparkSession, landed.inputFiles()
    if not files or read.isEmpty():
        return landed
    listed = spark.createDataFrame([(f,) for f in files], "input string")
    new = [unquote(r["input"]) for r in listed.join(read, "input", "left_anti").collect()]
    if not new:
        return landed.where("false")
    return spark.read.schema(landed.schema).option("basePath", path).parquet(*new)


class HourRuns:
    """The tables under ``root``, given by name and schema; a schema may hold the partition fields or leave them out.

    Groups of tables that change apart can share a root: each names the folder of its own ``runs``.
    Set ``hour_folders`` for tables whose hours need files of their own, ``run=/year=/month=/day=/hour=``.
    """

    def __init__(self, root: str, tables: dict[str, T.StructType], runs: str = "runs", hour_folders: bool = False):
        self.root, self.runs, self.hour_folders = root, f"{root}/{runs}", hour_folders
        self.tables = {name: T.StructType([f for f in schema if f.name not in HOUR_PARTITION_COLUMNS])
                       for name, schema in tables.items()}

    def _covered(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.runs, COVERED)

    def inputs(self, spark: SparkSession) -> DataFrame:
        """``(input)``: every file that a finished run has read."""
        return self._covered(spark).where("input != ''").select("input").distinct()

    def current(self, spark: SparkSession, hours: list[int | None] | None = None) -> list[str]:
        """Where each hour's rows are now, or those of ``hours``: ``run/hour``, or ``run`` for rows filed under no hour.

        Reads that share it see the same moment. The driver holds a short text for every
        hour, nine thousand for a year.
        """
        newest = self._covered(spark).groupBy("hour").agg(F.max_by("run", F.struct("number", "run")).alias("run"))
        wanted = None if hours is None else set(hours)
        return [r["run"] if r["hour"] is None else f"{r['run']}/{r['hour']}" for r in newest.collect()
                if wanted is None or r["hour"] in wanted]

    def _rows(self, spark: SparkSession, table: str) -> DataFrame:
        schema = T.StructType([*self.tables[table], T.StructField("run", T.StringType()), *HOUR_PARTITION_FIELDS])
        return read_table(spark, f"{self.root}/{table}", schema)

    def read(self, spark: SparkSession, table: str, current: list[str] | None = None) -> DataFrame:
        """The rows of ``table`` with their partition fields. Spark reads no other run's files."""
        current = self.current(spark) if current is None else current  # before the rows' files are listed
        return self._rows(spark, table).where(_among(current)).drop("run")

    def publish(self, tables: dict[str, DataFrame], hours: DataFrame,
                write: Callable[[DataFrame, str], None] | None = None) -> None:
        """Replaces ``hours`` (see ``covered``) in all tables by the given rows, which carry partition fields.

        A table without rows for an hour loses what it had there. ``hours`` must name
        every hour of the rows; without any, nothing changes. All rows are written
        before the hours change hands.
        """
        spark, run = hours.sparkSession, uuid.uuid4().hex
        write = write or (write_hour_folders if self.hour_folders else write_clustered)
        filed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in HOUR_PARTITION_FIELDS]
        run_concurrently(*[lambda name=name, rows=rows: write(
            rows.select(*self.tables[name].fieldNames(), *filed), f"{self.root}/{name}/run={run}")
            for name, rows in tables.items()])
        number = (self._covered(spark).agg(F.max("number")).first()[0] or 0) + 1
        hours.select("hour", "input", F.lit(number).cast("long").alias("number")).coalesce(1).write.parquet(
            f"{self.runs}/run={run}")  # a single file, so it appears at once

    def rewrite(self, spark: SparkSession, hours: list[int | None],
                changes: dict[str, Callable[[DataFrame], DataFrame]]) -> None:
        """Replaces the rows filed under ``hours`` by what ``changes`` makes of them; other tables keep theirs."""
        if hours:
            current = self.current(spark, hours)
            rows = {name: self.read(spark, name, current) for name in self.tables}
            self.publish({name: changes[name](r) if name in changes else r for name, r in rows.items()}, named(spark, hours))

    def superseded(self, spark: SparkSession) -> DataFrame:
        """``(table, file)``: files that hold no table's current rows, failed runs' included."""
        return self._contents(spark).groupBy("table", "file").agg(F.bool_or("current").alias("current")).where(
            "not current").drop("current")

    def release(self, spark: SparkSession) -> None:
        """Moves current rows out of the files that they share with replaced ones, so that these can be deleted.

        Readers see no change. Needed after an erasure, for example, to get rid of the erased rows' bytes.
        """
        while hours := self._beside_replaced(spark):  # an hour can lie in several files, each with other hours
            self.rewrite(spark, hours, {})

    def _beside_replaced(self, spark: SparkSession) -> list[int | None]:
        """The hours with current rows in files that hold replaced rows too."""
        contents = self._contents(spark)
        replaced = contents.where("not current").select("table", "file").distinct()
        return [r["hour"] for r in contents.where("current").join(replaced, ["table", "file"], "left_semi")
                .select("hour").distinct().collect()]

    def _contents(self, spark: SparkSession) -> DataFrame:
        """``(table, file, hour, current)``: the hours in each file, and whether readers take them from there."""
        current = _among(self.current(spark)).alias("current")
        return reduce(DataFrame.unionByName, [
            self._rows(spark, name).select(F.lit(name).alias("table"), F.input_file_name().alias("file"),
                                           hour_number().alias("hour"), current).distinct() for name in self.tables])


def _among(current: list[str]) -> Column:
    """Rows that are ``current``. Never null; the condition on ``run`` alone spares Spark the files of other runs."""
    if not current:
        return F.lit(False)
    place = "concat_ws('/', run, string(unix_date(make_date(year, month, day)) * 24L + hour))"
    runs = sorted({c.split("/")[0] for c in current})
    return F.expr(f"run IN ({', '.join(map(repr, runs))}) AND {place} IN ({', '.join(map(repr, current))})")


def write_clustered(rows: DataFrame, path: str) -> None:
    """Writes files that hours share, of a size that adaptive execution chooses."""
    cluster_by_hour(rows).sortWithinPartitions(*HOUR_PARTITION_COLUMNS).write.parquet(path)


def write_hour_folders(rows: DataFrame, path: str) -> None:
    """Writes a folder with files of its own for each hour."""
    cluster_by_hour(rows).write.partitionBy(*HOUR_PARTITION_COLUMNS).parquet(path)
