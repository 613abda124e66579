"""Subscriber and antenna dimensions: scans and validated loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cellmeter.operators.validate import split_unique_keys
from cellmeter.plans.landing import Landing
from cellmeter.plans.workspace import new_run_folder
from cellmeter.schemas import ANTENNAS, USERS
from cellmeter.sinks import jdbc as jdbc_sink
from cellmeter.sinks.files import write_quarantine
from cellmeter.sources import jdbc as jdbc_source
from cellmeter.sources.jdbc import JdbcConnection


def read_users(spark: SparkSession, conn: JdbcConnection, table: str = "user_metadata") -> DataFrame:
    """The subscriber dimension from the operational database, as it is."""
    return jdbc_source.read_table(spark, conn, table, schema=USERS)


def read_antennas(spark: SparkSession, conn: JdbcConnection, table: str = "antenna_metadata") -> DataFrame:
    """The antenna dimension from the operational database, as it is."""
    return jdbc_source.read_table(spark, conn, table, schema=ANTENNAS)


def user_dimension_scan(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The landed subscriber dimension, every row unchanged."""
    return Landing(spark, landing_dir).users()


def antenna_dimension_scan(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The landed antenna dimension, every row unchanged."""
    return Landing(spark, landing_dir).antennas()


def load_dimension(rows: DataFrame, target: str | tuple[JdbcConnection, str], quarantine_path: str,
                   key: str = "id", bucketed_as: tuple[str, int] | None = None) -> None:
    """Replace a dimension table's content with the rows whose key is non-null
    and unique; every other row goes to ``quarantine_path`` with its reason.

    ``target`` is a Parquet folder or a ``(connection, table)`` pair; a JDBC
    table is truncated and refilled, keeping its definition. With
    ``bucketed_as=(table_name, buckets)`` a Parquet target is written bucketed
    and sorted by ``key`` and registered as ``table_name``, so joins on the key
    shuffle only the other side (see ``register_bucketed_dimension``).
    """
    loaded, rejected = split_unique_keys(rows, key)
    if isinstance(target, tuple):
        conn, table = target
        jdbc_sink.overwrite(loaded, conn, table)
    elif bucketed_as is not None:
        table_name, buckets = bucketed_as
        (loaded.write.bucketBy(buckets, key).sortBy(key).mode("overwrite").format("parquet")
         .option("path", target).saveAsTable(table_name))
    else:
        loaded.write.mode("overwrite").parquet(target)
    write_quarantine(rejected, quarantine_path)


def register_bucketed_dimension(spark: SparkSession, table_name: str, path: str, schema: T.StructType,
                                buckets: int, key: str = "id") -> DataFrame:
    """The bucketed dimension at ``path`` as a table, registering its
    definition in this session's catalog when it is not known yet.

    A join on ``key`` then reads the dimension bucket by bucket and shuffles
    only the events, into the same number of partitions, instead of
    shuffling the whole dimension on every run.
    """
    if not spark.catalog.tableExists(table_name):
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE {table_name} ({cols}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) "
                  f"INTO {buckets} BUCKETS LOCATION '{path}'")
    return spark.table(table_name)


def _load(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    run = new_run_folder(spark, f"{name}_load")
    load_dimension(rows, f"{run}/{name}", f"{run}/{name}_quarantine")
    return spark.read.schema(rows.schema).parquet(f"{run}/{name}")


def user_dimension_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The users table after a validated load of the subscriber dimension."""
    return _load(spark, Landing(spark, landing_dir).users(), "users")


def antenna_dimension_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The antenna table after a validated load of the antenna dimension."""
    return _load(spark, Landing(spark, landing_dir).antennas(), "antennas")
