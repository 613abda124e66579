"""Streaming metering jobs.

``start_usage_stream`` and ``start_antenna_stream`` are the long-running jobs:
they decode a topic, archive every decoded record by event hour (exactly-once
file sink) and publish windowed aggregates, each query with its own
checkpoint. Aggregates use a watermark and append mode, so a window is
published once, when it closes, through a replay-safe micro-batch writer.

The functions taking a landing folder replay a captured topic as a stream that
delivers every record in its first micro-batch, drain it (``availableNow``),
and read back what the queries published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellmeter.functions.decode import decode_device_events, decode_telemetry_events
from cellmeter.operators import usage
from cellmeter.operators.enrich import enrich_antennas, enrich_users
from cellmeter.plans.landing import DEVICE_MESSAGES, TELEMETRY_MESSAGES, Landing
from cellmeter.plans.messages import (DECODE_DEVICE_EVENTS_SQL, DECODE_TELEMETRY_EVENTS_SQL,
                                      TELEMETRY_PARTITION_COLUMNS_SQL, TIME_PARTITION_COLUMNS_SQL,
                                      decoded_devices_sql, decoded_telemetry_sql)
from cellmeter.plans.workspace import new_run_folder
from cellmeter.schemas import (ARCHIVED_DEVICE_EVENT, ARCHIVED_TELEMETRY_EVENT, BROKER_RECORD, BYTE_TOTALS, TOTAL_KEYS,
                               DEVICE_COUNTS, QUOTA_ALERTS, QUOTA_BREACHES)
from cellmeter.sinks.batches import BatchTable
from cellmeter.functions.timecols import parse_duration
from cellmeter.streaming.aggregates import (DEFAULT_DELAY, devices_count_readings, implausible_event_times,
                                            plausible_event_times, stream_byte_totals)
from cellmeter.streaming.aggregates import stream_devices_by_location as device_counts_by_location
from cellmeter.streaming.aggregates import stream_quota_breaches
from cellmeter.streaming.alerts import quota_alerts
from cellmeter.streaming.archive import apply_trigger, start_archive


def publish_stream(rows: DataFrame, table, writer: str, checkpoint: str, available_now: bool = False,
                   processing_time: str | None = None) -> StreamingQuery:
    """Start a query appending ``rows`` to ``table`` micro-batch by
    micro-batch; ``table`` provides a replay-safe ``batch_writer``."""
    w = (rows.writeStream.outputMode("append").foreachBatch(table.batch_writer(writer))
         .option("checkpointLocation", checkpoint).queryName(writer))
    return apply_trigger(w, available_now, processing_time).start()


def archive_device_stream(messages: DataFrame, path: str, checkpoint: str, available_now: bool = False,
                          processing_time: str | None = None) -> StreamingQuery:
    """Archive every decoded device record, before any join, by UTC event hour."""
    return start_archive(decode_device_events(messages), path, checkpoint, "device_archive",
                         available_now, processing_time)


def archive_telemetry_stream(messages: DataFrame, path: str, checkpoint: str, available_now: bool = False,
                             processing_time: str | None = None) -> StreamingQuery:
    """Archive every decoded telemetry record, before any join, by UTC event hour."""
    return start_archive(decode_telemetry_events(messages), path, checkpoint, "telemetry_archive",
                         available_now, processing_time)


def start_usage_stream(messages: DataFrame, users: DataFrame, archive_path: str, bytes_table,
                       checkpoint_root: str, width: str = "5 minutes", delay: str = DEFAULT_DELAY,
                       available_now: bool = False, processing_time: str | None = None,
                       salt_buckets: int | None = None, max_event_lead: str | None = None,
                       held_back=None) -> list[StreamingQuery]:
    """The streaming usage job: archive decoded device records and publish
    5-minute byte totals per antenna, user and app to the bytes table.

    The three totals share one stateful aggregation (see
    ``stream_byte_totals``), so the topic is read and joined once for them.
    The user dimension is re-read for every micro-batch, so new subscribers
    count from the next batch on; it is broadcast when small, and
    ``salt_buckets`` spreads a heavy user over several tasks when it is not.
    For a large subscriber table, pass the bucketed copy written by
    ``plans.dimensions.load_dimension(..., bucketed_as=...)``: each micro-batch
    then reads it bucket by bucket and shuffles only the events. A direct JDBC
    read has no size estimate, so Spark would never broadcast it and would
    shuffle the whole table in every micro-batch.
    ``max_event_lead`` (such as ``"1 hour"``) keeps events stamped further
    ahead of their broker time out of the totals, so that they cannot close
    every window at once; they are still archived. By default every event
    counts. ``held_back``, a table of ``timestamp, bytes``, records what was kept
    out (see ``operators.reconcile.held_back_by_hour``).
    """
    events = decode_device_events(messages)
    archive = start_archive(events, archive_path, f"{checkpoint_root}/archive", "device_archive",
                            available_now, processing_time)
    counted, queries = events, [archive]
    if max_event_lead is not None:
        stamped = decode_device_events(messages.withColumnRenamed("timestamp", "broker_timestamp"),
                                       keep=["broker_timestamp"])
        counted = plausible_event_times(stamped, parse_duration(max_event_lead)).drop("broker_timestamp")
        if held_back is not None:
            kept_out = implausible_event_times(stamped, parse_duration(max_event_lead)).select("timestamp", "bytes")
            queries.append(publish_stream(kept_out, held_back, "held_back", f"{checkpoint_root}/held_back",
                                          available_now, processing_time))
    totals = stream_byte_totals(enrich_users(counted, users, salt_buckets), usage.FIVE_MINUTE_TOTALS, width, delay)
    queries.append(publish_stream(totals, bytes_table, "usage_totals", f"{checkpoint_root}/usage_totals",
                                  available_now, processing_time))
    return queries


def start_antenna_stream(messages: DataFrame, antennas: DataFrame, archive_path: str, counts_table,
                         checkpoint_root: str, width: str = "5 minutes", delay: str = DEFAULT_DELAY,
                         available_now: bool = False, processing_time: str | None = None,
                         salt_buckets: int | None = None) -> list[StreamingQuery]:
    """The streaming antenna job: archive decoded telemetry and publish
    5-minute device-count statistics per location to antenna_agg.

    ``salt_buckets`` spreads a busy antenna's readings over several tasks when the
    antennas are too many to broadcast."""
    readings = decode_telemetry_events(messages)
    archive = start_archive(readings, archive_path, f"{checkpoint_root}/archive", "telemetry_archive",
                            available_now, processing_time)
    counts = device_counts_by_location(enrich_antennas(devices_count_readings(readings), antennas, salt_buckets), width, delay)
    publish = publish_stream(counts, counts_table, "devices_by_location", f"{checkpoint_root}/devices_by_location",
                             available_now, processing_time)
    return [archive, publish]


def start_quota_alerts(messages: DataFrame, users: DataFrame, alerts_table, checkpoint: str, available_now: bool = False,
                       processing_time: str | None = None, salt_buckets: int | None = None) -> StreamingQuery:
    """Publish an alert as soon as an email's usage in an hour exceeds its quota (see ``quota_alerts``).

    ``alerts_table`` keeps the latest row per ``timestamp`` and ``email``; read it with ``raised_alerts``.
    """
    events = decode_device_events(messages.withColumnRenamed("timestamp", "broker_timestamp"), keep=["broker_timestamp"])
    return publish_stream(quota_alerts(enrich_users(events, users, salt_buckets)), alerts_table, "quota_alerts", checkpoint,
                          available_now, processing_time)


def raised_alerts(alerts: DataFrame) -> DataFrame:
    """The published alerts without those that a correction took back."""
    return alerts.where(F.col("usage") > F.col("quota"))


def drain(queries: list[StreamingQuery]) -> None:
    """Wait for ``availableNow`` queries to finish, raising any failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")


# Jobs over a landing folder.

def _drain_to_files(spark: SparkSession, rows: DataFrame, name: str, schema) -> DataFrame:
    run = new_run_folder(spark, name)
    q = (rows.writeStream.format("parquet").option("path", f"{run}/out")
         .option("checkpointLocation", f"{run}/checkpoint").outputMode("append")
         .trigger(availableNow=True).start())
    drain([q])
    return spark.read.schema(schema).parquet(f"{run}/out")


def message_stream_source(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The device topic delivered as a stream of unchanged broker records."""
    return _drain_to_files(spark, Landing(spark, landing_dir).message_stream(DEVICE_MESSAGES),
                           "device_topic", BROKER_RECORD)


def telemetry_stream_source(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The telemetry topic delivered as a stream of unchanged broker records."""
    return _drain_to_files(spark, Landing(spark, landing_dir).message_stream(TELEMETRY_MESSAGES),
                           "telemetry_topic", BROKER_RECORD)


def stream_enrich_users(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Decoded device stream joined to the subscriber dimension (no watermark)."""
    t = Landing(spark, landing_dir)
    rows = enrich_users(decode_device_events(t.message_stream(DEVICE_MESSAGES)), t.users())
    return _drain_to_files(spark, rows, "stream_enrich_users", rows.schema)


def stream_enrich_antennas(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Decoded telemetry stream joined to the antenna dimension (no watermark)."""
    t = Landing(spark, landing_dir)
    rows = enrich_antennas(decode_telemetry_events(t.message_stream(TELEMETRY_MESSAGES)), t.antennas())
    return _drain_to_files(spark, rows, "stream_enrich_antennas", rows.schema)


def stream_parquet_archive(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The device archive written by the streaming archiver, read back."""
    run = new_run_folder(spark, "device_stream_archive")
    drain([archive_device_stream(Landing(spark, landing_dir).message_stream(DEVICE_MESSAGES),
                                 f"{run}/data", f"{run}/checkpoint", available_now=True)])
    return spark.read.schema(ARCHIVED_DEVICE_EVENT).parquet(f"{run}/data")


def stream_telemetry_archive(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The telemetry archive written by the streaming archiver, read back."""
    run = new_run_folder(spark, "telemetry_stream_archive")
    drain([archive_telemetry_stream(Landing(spark, landing_dir).message_stream(TELEMETRY_MESSAGES),
                                    f"{run}/data", f"{run}/checkpoint", available_now=True)])
    return spark.read.schema(ARCHIVED_TELEMETRY_EVENT).parquet(f"{run}/data")


def _stream_totals(spark: SparkSession, landing_dir: str, spec: usage.TotalSpec, name: str) -> DataFrame:
    t = Landing(spark, landing_dir)
    run = new_run_folder(spark, name)
    table = BatchTable(f"{run}/bytes", BYTE_TOTALS, TOTAL_KEYS)
    totals = stream_byte_totals(enrich_users(decode_device_events(t.message_stream(DEVICE_MESSAGES)), t.users()),
                                [spec])
    drain([publish_stream(totals, table, name, f"{run}/checkpoint", available_now=True)])
    return table.read(spark)


def stream_bytes_by_antenna(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Closed 5-minute windows of bytes per antenna, as published to the bytes table."""
    return _stream_totals(spark, landing_dir, usage.ANTENNA_5M, "bytes_by_antenna")


def stream_bytes_by_user(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Closed 5-minute windows of bytes per user id, as published to the bytes table."""
    return _stream_totals(spark, landing_dir, usage.USER_5M, "bytes_by_user")


def stream_bytes_by_app(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Closed 5-minute windows of bytes per app, as published to the bytes table."""
    return _stream_totals(spark, landing_dir, usage.APP_5M, "bytes_by_app")


def stream_jdbc_sink(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The bytes table after the per-antenna totals were published micro-batch
    by micro-batch through the replay-safe writer."""
    return _stream_totals(spark, landing_dir, usage.ANTENNA_5M, "bytes_sink")


def stream_quota_exceeded(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Quota alerts per email and closed hour, appended to user_quota_limit."""
    t = Landing(spark, landing_dir)
    run = new_run_folder(spark, "stream_quota")
    table = BatchTable(f"{run}/user_quota_limit", QUOTA_BREACHES, ["timestamp", "email"])
    breaches = stream_quota_breaches(enrich_users(decode_device_events(t.message_stream(DEVICE_MESSAGES)),
                                                  t.users()))
    drain([publish_stream(breaches, table, "quota_alerts", f"{run}/checkpoint", available_now=True)])
    return table.read(spark).select("timestamp", "email", "usage", "quota")


def stream_quota_alerts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """When each email's usage first exceeded its quota, per hour, alerted while the hour was running."""
    t = Landing(spark, landing_dir)
    run = new_run_folder(spark, "stream_quota_alerts")
    table = BatchTable(f"{run}/quota_alerts", QUOTA_ALERTS, ["timestamp", "email"])
    drain([start_quota_alerts(t.message_stream(DEVICE_MESSAGES), t.users(), table, f"{run}/checkpoint", available_now=True)])
    return raised_alerts(table.read(spark))


def stream_devices_by_location(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Closed 5-minute windows of device-count statistics per location."""
    t = Landing(spark, landing_dir)
    run = new_run_folder(spark, "stream_devices_by_location")
    table = BatchTable(f"{run}/antenna_agg", DEVICE_COUNTS, ["location", "date"], "date")
    readings = devices_count_readings(decode_telemetry_events(t.message_stream(TELEMETRY_MESSAGES)))
    drain([publish_stream(device_counts_by_location(enrich_antennas(readings, t.antennas())), table, "devices_by_location",
                          f"{run}/checkpoint", available_now=True)])
    return table.read(spark)


def stream_usage_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Run the streaming usage job over the captured topic; returns the bytes table."""
    t = Landing(spark, landing_dir)
    run = new_run_folder(spark, "stream_usage")
    table = BatchTable(f"{run}/bytes", BYTE_TOTALS, TOTAL_KEYS)
    drain(start_usage_stream(t.message_stream(DEVICE_MESSAGES), t.users(), f"{run}/data", table,
                             f"{run}/checkpoints", available_now=True))
    return table.read(spark)


def stream_usage_job_guarded(spark: SparkSession, landing_dir: str, max_event_lead: str = "1 hour") -> DataFrame:
    """Run the streaming usage job with events stamped more than
    ``max_event_lead`` ahead of their broker time kept out of the totals (they
    are still archived); returns the bytes table.

    Without the guard, one event with a far-future time (a millisecond epoch
    read as seconds) moves the watermark past every real window, so later
    events of the real period are all dropped as late.
    """
    t = Landing(spark, landing_dir)
    run = new_run_folder(spark, "stream_usage_guarded")
    table = BatchTable(f"{run}/bytes", BYTE_TOTALS, TOTAL_KEYS)
    drain(start_usage_stream(t.message_stream(DEVICE_MESSAGES), t.users(), f"{run}/data", table,
                             f"{run}/checkpoints", available_now=True, max_event_lead=max_event_lead))
    return table.read(spark)


def stream_antenna_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Run the streaming antenna job over the captured topic; returns antenna_agg."""
    t = Landing(spark, landing_dir)
    run = new_run_folder(spark, "stream_antenna")
    table = BatchTable(f"{run}/antenna_agg", DEVICE_COUNTS, ["location", "date"], "date")
    drain(start_antenna_stream(t.message_stream(TELEMETRY_MESSAGES), t.antennas(), f"{run}/data", table,
                               f"{run}/checkpoints", available_now=True))
    return table.read(spark)


# Reference SQL (DuckDB dialect, UTC session) stating what the drained
# streaming jobs return. A window is closed, and so published, when its end is
# at or before the latest joined event time minus the 5-second delay.

def _joined_devices_sql() -> str:
    return f"""
    SELECT d.*, u.name, u.email, u.quota FROM ({decoded_devices_sql()}) d JOIN user_metadata u ON d.id = u.id"""


def _guarded_devices_sql(lead_seconds: int = 3600) -> str:
    """Joined device events stamped at most ``lead_seconds`` after their broker time."""
    return f"""
    SELECT d.bytes, d."timestamp", d.app, d.id, d.antenna_id, u.name, u.email, u.quota
    FROM ({decoded_devices_sql('"timestamp" AS broker')}) d JOIN user_metadata u ON d.id = u.id
    WHERE epoch_us(d."timestamp") <= epoch_us(d.broker) + {lead_seconds * 1_000_000}"""


def _closed_totals_sql(key: str, width: str, tag: str, joined: str | None = None) -> str:
    joined = joined or _joined_devices_sql()
    return f"""
    SELECT time_bucket(INTERVAL '{width}', "timestamp") AS "timestamp", {key} AS id,
           CAST(sum(bytes) AS BIGINT) AS value, '{tag}' AS type
    FROM ({joined}) WHERE "timestamp" IS NOT NULL
    GROUP BY 1, 2
    HAVING time_bucket(INTERVAL '{width}', "timestamp") + INTERVAL '{width}'
           <= (SELECT max("timestamp") FROM ({joined})) - INTERVAL '5 seconds'"""


STREAM_BYTES_BY_ANTENNA_SQL = _closed_totals_sql("antenna_id", "5 minutes", "total_bytes_by_antenna")
STREAM_BYTES_BY_USER_SQL = _closed_totals_sql("id", "5 minutes", "total_bytes_transmited_by_user")
STREAM_BYTES_BY_APP_SQL = _closed_totals_sql("app", "5 minutes", "total_bytes_transmited_by_app")
STREAM_JDBC_SINK_SQL = STREAM_BYTES_BY_ANTENNA_SQL
STREAM_USAGE_JOB_SQL = " UNION ALL ".join([STREAM_BYTES_BY_ANTENNA_SQL, STREAM_BYTES_BY_USER_SQL,
                                           STREAM_BYTES_BY_APP_SQL])
STREAM_USAGE_JOB_GUARDED_SQL = " UNION ALL ".join(
    _closed_totals_sql(key, "5 minutes", tag, _guarded_devices_sql())
    for key, tag in [("antenna_id", "total_bytes_by_antenna"), ("id", "total_bytes_transmited_by_user"),
                     ("app", "total_bytes_transmited_by_app")])

STREAM_QUOTA_EXCEEDED_SQL = f"""
    SELECT time_bucket(INTERVAL '1 hour', "timestamp") AS "timestamp", email,
           CAST(sum(bytes) AS BIGINT) AS usage, max(quota) AS quota
    FROM ({_joined_devices_sql()}) WHERE "timestamp" IS NOT NULL
    GROUP BY 1, 2
    HAVING sum(bytes) > max(quota)
       AND time_bucket(INTERVAL '1 hour', "timestamp") + INTERVAL '1 hour'
           <= (SELECT max("timestamp") FROM ({_joined_devices_sql()})) - INTERVAL '5 seconds'"""


STREAM_QUOTA_ALERTS_SQL = f"""
    WITH steps AS (
        SELECT time_bucket(INTERVAL '1 hour', d."timestamp") AS "timestamp", u.email, d.broker,
               sum(d.bytes) AS bytes, max(u.quota) AS quota
        FROM ({decoded_devices_sql('"timestamp" AS broker')}) d JOIN user_metadata u ON d.id = u.id
        WHERE abs(epoch_us(d."timestamp") - epoch_us(d.broker)) <= {86_400 * 1_000_000}
        GROUP BY ALL),
    running AS (
        SELECT "timestamp", email, broker, sum(bytes) OVER w AS usage, max(quota) OVER w AS quota
        FROM steps WINDOW w AS (PARTITION BY "timestamp", email ORDER BY broker))
    SELECT "timestamp", email, min(broker) AS alerted, CAST(arg_min(usage, broker) AS BIGINT) AS usage,
           arg_min(quota, broker) AS quota
    FROM running WHERE usage > quota GROUP BY 1, 2"""


def _kept_counts_sql() -> str:
    return f"""
    SELECT t.*, a.location FROM ({decoded_telemetry_sql()}) t JOIN antenna_metadata a ON t.id = a.id
    WHERE t.metric = 'devices_count' AND t."timestamp" IS NOT NULL"""


STREAM_DEVICES_BY_LOCATION_SQL = f"""
    SELECT location, time_bucket(INTERVAL '5 minutes', "timestamp") AS date,
           CAST(round(avg(value)) AS BIGINT) AS avg_devices_count,
           max(value) AS max_devices_count, min(value) AS min_devices_count
    FROM ({_kept_counts_sql()})
    GROUP BY 1, 2
    HAVING time_bucket(INTERVAL '5 minutes', "timestamp") + INTERVAL '5 minutes'
           <= (SELECT max("timestamp") FROM ({_kept_counts_sql()})) - INTERVAL '5 seconds'"""

STREAM_ANTENNA_JOB_SQL = STREAM_DEVICES_BY_LOCATION_SQL


def _enrich_stream_sql() -> tuple[str, str]:
    users = f"""
    SELECT d.bytes, d."timestamp", d.app, d.id, d.antenna_id, u.name, u.email, u.quota
    FROM ({DECODE_DEVICE_EVENTS_SQL}) d JOIN user_metadata u ON d.id = u.id"""
    antennas = f"""
    SELECT t."timestamp", t.id, t.metric, t.value, a.model, a.version, a.location
    FROM ({DECODE_TELEMETRY_EVENTS_SQL}) t JOIN antenna_metadata a ON t.id = a.id"""
    return users, antennas


STREAM_ENRICH_USERS_SQL, STREAM_ENRICH_ANTENNAS_SQL = _enrich_stream_sql()

STREAM_PARQUET_ARCHIVE_SQL = TIME_PARTITION_COLUMNS_SQL
STREAM_TELEMETRY_ARCHIVE_SQL = TELEMETRY_PARTITION_COLUMNS_SQL
MESSAGE_STREAM_SOURCE_SQL = "SELECT * FROM device_messages"
TELEMETRY_STREAM_SOURCE_SQL = "SELECT * FROM telemetry_messages"
