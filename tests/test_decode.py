"""Permissive payload decoding and UTC partition fields."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cellmeter.functions.decode import decode_device_events, decode_telemetry_events
from cellmeter.functions.timecols import to_utc_hour, with_time_partition_columns
from cellmeter.schemas import DEVICE_EVENT

UTC = dt.timezone.utc
H22 = int(dt.datetime(2024, 1, 31, 22, tzinfo=UTC).timestamp()) * 1_000_000

# Payloads made up for the test: well-formed, dirty and broken variants.
CASES = [
    ('{"bytes":1,"timestamp":"2024-01-31T22:00:00Z","id":"u"}', (1, H22, "u")),
    ('{"bytes":2,"timestamp":1706738400,"id":"u"}', (2, H22, "u")),
    ('{"bytes":3,"timestamp":"2024-01-31T23:00:00+01:00","id":"u","x":1}', (3, H22, "u")),
    ('{"timestamp":1706738400,"id":"u"}', (None, H22, "u")),
    ('{"bytes":"many","timestamp":1706738400,"id":"u"}', (None, H22, "u")),
    ('{"bytes":"5","timestamp":1706738400,"id":"u"}', (None, H22, "u")),
    ('{"bytes":6,"timestamp":"soon","id":"u"}', (6, None, "u")),
    ('{"bytes":6,"timestamp":"2024-01-31T22:00:00","id":"u"}', (6, None, "u")),
    ('{"bytes":6,"timestamp":"1706738400","id":"u"}', (6, None, "u")),
    ('not json', (None, None, None)),
    (None, (None, None, None)),
    ('{"bytes":9,"timestamp":1706738400000,"id":"u"}', (9, 1706738400000 * 1_000_000, "u")),
    ('{"bytes":10,"timestamp":1706738400,"id":7}', (10, H22, "7")),
    ('{"BYTES":11,"timestamp":1706738400,"id":"u"}', (None, H22, "u")),
    ('{"bytes":12,"timestamp":"2024-01-31T22:00:00.123456Z","id":"u"}', (12, H22 + 123456, "u")),
]


def messages(spark, payloads):
    rows = [(i % 3, i, p.encode() if p is not None else None) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "partition int, offset bigint, value binary")


def test_device_payloads_decode_permissively(spark):
    df = decode_device_events(messages(spark, [c[0] for c in CASES]))
    assert df.schema == DEVICE_EVENT
    got = [(r["bytes"], r["ts"], r["id"]) for r in
           df.select("bytes", F.unix_micros("timestamp").alias("ts"), "id").collect()]
    assert got == [c[1] for c in CASES]


def test_partition_fields_are_utc_and_keep_far_years(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = with_time_partition_columns(decode_device_events(messages(spark, [CASES[1][0], CASES[11][0],
                                                                               CASES[6][0]])))
        got = [tuple(r) for r in df.select("year", "month", "day", "hour").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got[0] == (2024, 1, 31, 22)
    assert got[1][0] > 50000
    assert got[2] == (None, None, None, None)


def test_telemetry_payloads(spark):
    payloads = ['{"timestamp":1706738400,"id":"CELL-1","metric":"status","value":-1}',
                '{"timestamp":"n/a","id":"CELL-1","metric":"status","value":"1"}',
                '{"timestamp":1706738400,"id":"CELL-1","metric":"sta']
    got = [tuple(r) for r in decode_telemetry_events(messages(spark, payloads))
           .select(F.unix_micros("timestamp"), "id", "metric", "value").collect()]
    assert got == [(H22, "CELL-1", "status", -1), (None, "CELL-1", "status", None), (None, None, None, None)]


def test_partition_fields_ignore_daylight_saving(spark):
    # 05:30 UTC on 2026-11-01 is 01:30 in New York during the repeated hour.
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        at = dt.datetime(2026, 11, 1, 5, 30, tzinfo=UTC)
        df = with_time_partition_columns(spark.createDataFrame([(at,)], "timestamp timestamp"))
        got = tuple(df.select("year", "month", "day", "hour").collect()[0])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == (2026, 11, 1, 5)


def test_hour_parameter_honours_offset():
    assert to_utc_hour("2024-02-01T00:30:00+01:00") == dt.datetime(2024, 1, 31, 23, tzinfo=UTC)
    assert to_utc_hour("2024-01-31T22:59:59Z") == dt.datetime(2024, 1, 31, 22, tzinfo=UTC)
