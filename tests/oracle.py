"""Comparison of a Spark result with a DuckDB query over the same Parquet tables.

Timestamps are compared as epoch microseconds on both sides, because some
event times lie beyond the year 9999 that Python datetimes can hold; doubles
are rounded to nine decimals.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellmeter.sources.archive import busiest_range

TABLES = ("device_messages", "telemetry_messages", "device_archive", "telemetry_archive",
          "user_metadata", "antenna_metadata")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def spark_rows(df: DataFrame) -> Counter:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return Counter(tuple(_norm(v) for v in r) for r in df.select(*cols).collect())


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    types = [str(t) for t in rel.types]
    sel = ", ".join(
        f'epoch_us("{n}")::BIGINT AS "{n}"' if t.startswith("TIMESTAMP") else f'"{n}"'
        for n, t in zip(names, types))
    return Counter(tuple(_norm(v) for v in r) for r in con.sql(f"SELECT {sel} FROM ({sql})").fetchall())


def assert_same(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    got, want = spark_rows(df), duck_rows(con, sql)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
    return sum(got.values())


def busiest_hour(archive: DataFrame) -> dt.datetime:
    """The UTC hour with most archive rows."""
    return dt.datetime.fromtimestamp(busiest_range(archive)[0] * 3600, dt.timezone.utc)
