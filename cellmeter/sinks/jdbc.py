"""Relational result tables over JDBC.

``append`` and ``overwrite`` are plain Spark JDBC writes, run from the
executors. ``JdbcTable.replace_rows`` makes a write replay-safe: the rows go
from the executors to a staging table, then one transaction on the database
deletes the target rows sharing a key with the staging rows (null keys match
null keys) and inserts the staging rows. Passwords stay out of logs: only
``JdbcConnection`` carries them and its ``repr`` hides them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cellmeter.sources.jdbc import JdbcConnection


def append(rows: DataFrame, conn: JdbcConnection, table: str, batch_size: int = 10_000) -> None:
    """Append rows, matching columns by name; a missing table is created."""
    (rows.write.mode("append").format("jdbc").options(**conn.options())
     .option("dbtable", table).option("batchsize", str(batch_size)).save())


def overwrite(rows: DataFrame, conn: JdbcConnection, table: str, batch_size: int = 10_000) -> None:
    """Replace the table's content, keeping its definition (truncate, then insert)."""
    (rows.write.mode("overwrite").format("jdbc").options(**conn.options())
     .option("dbtable", table).option("truncate", "true").option("batchsize", str(batch_size)).save())


def replace_statements(table: str, staging_table: str, key_columns: list[str], columns: list[str]) -> list[str]:
    """SQL that moves staged rows into ``table``, replacing rows with the same
    key; keys compare null-safely, so a null key replaces a null key."""
    same_key = " AND ".join(
        f"({table}.{k} = s.{k} OR ({table}.{k} IS NULL AND s.{k} IS NULL))" for k in key_columns)
    cols = ", ".join(columns)
    return [
        f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {staging_table} s WHERE {same_key})",
        f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging_table}",
    ]


def sql_hour(hour: int) -> str:
    """The start of an hour, counted since the epoch, as an SQL timestamp; years beyond 9999 keep their digits."""
    cycles, rest = divmod(hour, 400 * 365 * 24 + 97 * 24)  # the calendar repeats every 400 years
    start = dt.datetime(1970, 1, 1) + dt.timedelta(hours=rest)
    return f"TIMESTAMP '{start.year + 400 * cycles:04d}-{start:%m-%d %H:%M:%S}'"


def clear_statements(table: str, time_column: str, hours: list[int]) -> list[str]:
    """SQL deleting the rows whose ``time_column`` lies in one of the ``hours`` since the epoch (UTC), a
    statement for each unbroken stretch of hours."""
    starts = [h for h in sorted(set(hours)) if h - 1 not in hours]
    ends = [h + 1 for h in sorted(set(hours)) if h + 1 not in hours]
    return [f"DELETE FROM {table} WHERE {time_column} >= {sql_hour(a)} AND {time_column} < {sql_hour(b)}"
            for a, b in zip(starts, ends)]


class JdbcTable:
    """A result table whose writes replace rows by key, and, for a processed
    hour, that whole hour of ``time_column``."""

    def __init__(self, spark: SparkSession, conn: JdbcConnection, table: str, key_columns: list[str],
                 time_column: str = "timestamp"):
        self.spark = spark
        self.conn = conn
        self.table = table
        self.key_columns = key_columns
        self.time_column = time_column

    def _execute(self, statements: list[str]) -> None:
        # One transaction on a driver-side connection; no rows pass through it.
        jvm = self.spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for name, value in self.conn.options().items():
            if name != "url":
                props.setProperty(name, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.conn.url, props)
        try:
            connection.setAutoCommit(False)
            statement = connection.createStatement()
            for sql in statements:
                statement.executeUpdate(sql)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()

    def replace_rows(self, rows: DataFrame, staging_table: str, hours: list[int] | None = None) -> None:
        """Write ``rows`` so that each key appears once, with its new values.

        The table's other rows of ``hours`` (hours since the epoch) go in the same
        transaction. A missing table is created first.
        """
        append(rows.limit(0), self.conn, self.table)
        overwrite_staging = rows.write.mode("overwrite").format("jdbc").options(**self.conn.options())
        overwrite_staging.option("dbtable", staging_table).save()
        self._execute(clear_statements(self.table, self.time_column, hours or [])
                      + replace_statements(self.table, staging_table, self.key_columns, rows.columns))

    def publish(self, rows: DataFrame, hours: list[int]) -> None:
        """Replace the table's rows of ``hours`` by ``rows``, staging through ``<table>_staging``."""
        self.replace_rows(rows, f"{self.table}_staging", hours)

    def batch_writer(self, staging_prefix: str):
        """A ``foreachBatch`` function replacing each micro-batch's keys."""
        def write(rows: DataFrame, batch_id: int) -> None:
            self.replace_rows(rows, f"{staging_prefix}_staging")
        return write
