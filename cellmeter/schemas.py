"""Schemas of the metering data and the tags that label its result rows."""

from pyspark.sql import types as T

# Decoded device event: the five fields of a device usage payload.
DEVICE_EVENT = T.StructType([
    T.StructField("bytes", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("app", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("antenna_id", T.StringType()),
])

# Decoded antenna telemetry reading.
TELEMETRY_EVENT = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("id", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.LongType()),
])

# Calendar fields of the event time (UTC) that name an archive partition.
HOUR_PARTITION_COLUMNS = ["year", "month", "day", "hour"]

HOUR_PARTITION_FIELDS = [T.StructField(c, T.IntegerType()) for c in HOUR_PARTITION_COLUMNS]

ARCHIVED_DEVICE_EVENT = T.StructType(DEVICE_EVENT.fields + HOUR_PARTITION_FIELDS)
ARCHIVED_TELEMETRY_EVENT = T.StructType(TELEMETRY_EVENT.fields + HOUR_PARTITION_FIELDS)

# A broker record as a message topic delivers it (the Kafka record layout).
BROKER_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

USERS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("quota", T.LongType()),
])

ANTENNAS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("location", T.StringType()),
])

# Long-format byte totals, the layout of the bytes and bytes_hourly tables.
BYTE_TOTALS = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("id", T.StringType()),
    T.StructField("value", T.LongType()),
    T.StructField("type", T.StringType()),
])

# What tells byte totals apart.
TOTAL_KEYS = ["timestamp", "id", "type"]

# Quota breaches, the layout of the user_quota_limit table.
QUOTA_BREACHES = T.StructType([
    T.StructField("email", T.StringType()),
    T.StructField("usage", T.LongType()),
    T.StructField("quota", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

# Quota alerts, raised while their hour is still running.
QUOTA_ALERTS = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("email", T.StringType()),
    T.StructField("alerted", T.TimestampType()),
    T.StructField("usage", T.LongType()),
    T.StructField("quota", T.LongType()),
])

# Device-count statistics per location (antenna_agg and antenna_1h_agg).
DEVICE_COUNTS = T.StructType([
    T.StructField("location", T.StringType()),
    T.StructField("date", T.TimestampType()),
    T.StructField("avg_devices_count", T.LongType()),
    T.StructField("max_devices_count", T.LongType()),
    T.StructField("min_devices_count", T.LongType()),
])

# Distinct error antennas per model and version (antenna_errors_agg).
ERROR_ANTENNAS = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("antennas_num", T.LongType()),
    T.StructField("date", T.TimestampType()),
])

# Status shares per antenna (antenna_percent_agg).
STATUS_SHARES = T.StructType([
    T.StructField("date", T.TimestampType()),
    T.StructField("id", T.StringType()),
    T.StructField("enable", T.DoubleType()),
    T.StructField("disable", T.DoubleType()),
    T.StructField("error", T.DoubleType()),
])

# What one archived hour adds to the hourly results, to be merged with what other
# hours add to the same window: byte totals with the email's quota, and readings per
# antenna (counts of devices, then status codes).
HOURLY_USAGE = T.StructType(BYTE_TOTALS.fields + [T.StructField("quota", T.LongType())])
ANTENNA_READINGS = T.StructType([
    T.StructField("date", T.TimestampType()),
    T.StructField("id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("counts", T.LongType()),
    T.StructField("counts_known", T.LongType()),
    T.StructField("devices", T.DoubleType()),
    T.StructField("max_devices", T.LongType()),
    T.StructField("min_devices", T.LongType()),
    T.StructField("statuses", T.LongType()),
    T.StructField("enabled", T.LongType()),
    T.StructField("disabled", T.LongType()),
    T.StructField("errors", T.LongType()),
])

# Values of the `type` column of the byte-total tables. They are output data
# read by downstream consumers, so their spelling is kept as published.
TYPE_BY_ANTENNA = "total_bytes_by_antenna"
TYPE_BY_USER = "total_bytes_transmited_by_user"
TYPE_BY_APP = "total_bytes_transmited_by_app"
TYPE_BY_EMAIL = "total_bytes_transmited_by_email"

# Telemetry metric names and status codes.
METRIC_DEVICES_COUNT = "devices_count"
METRIC_STATUS = "status"
STATUS_ENABLED = 1
STATUS_DISABLED = 0
STATUS_ERROR = -1
