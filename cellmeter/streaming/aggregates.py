"""Windowed streaming aggregates with an event-time watermark, in append mode.

The watermark (latest event time seen minus the delay) decides when a window
closes: in append mode each window is emitted once, with its final value, when
the watermark reaches its end, and its state is then evicted; rows arriving
later for a closed window are dropped. The state is one running aggregate per
key and open window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.operators.antennas import device_count_stats
from cellmeter.schemas import METRIC_DEVICES_COUNT
from cellmeter.operators.usage import TotalSpec

DEFAULT_DELAY = "5 seconds"


def plausible_event_times(events: DataFrame, max_lead_seconds: int,
                          broker_time: str = "broker_timestamp") -> DataFrame:
    """Events whose time is at most ``max_lead_seconds`` ahead of the time the
    broker received them.

    A device clock far in the future (or a millisecond epoch read as seconds)
    would otherwise move the watermark past every real window at once and
    make all later events late. Applied before a watermark, this keeps such
    events out of the aggregate while the archive still holds them.
    """
    return events.where(~_too_early(max_lead_seconds, broker_time))


def implausible_event_times(events: DataFrame, max_lead_seconds: int, broker_time: str = "broker_timestamp") -> DataFrame:
    """The events that ``plausible_event_times`` keeps out."""
    return events.where(_too_early(max_lead_seconds, broker_time))


def _too_early(max_lead_seconds: int, broker_time: str) -> Column:
    return F.col("timestamp") > F.col(broker_time) + F.make_dt_interval(secs=F.lit(max_lead_seconds))


def _watermarked(events: DataFrame, delay: str) -> DataFrame:
    return events.where(F.col("timestamp").isNotNull()).withWatermark("timestamp", delay)


def stream_byte_totals(enriched: DataFrame, specs: tuple[TotalSpec, ...] | list[TotalSpec],
                       width: str = "5 minutes", delay: str = DEFAULT_DELAY) -> DataFrame:
    """Byte totals per key and ``width`` window, as ``timestamp, id, value, type``.

    ``enriched`` is the user-joined event stream; the watermark is placed
    after the join. Several totals share one stateful aggregation: each event
    is expanded into one (type, key) row per spec, so the stream is read and
    joined once and all totals close together under the same watermark.
    """
    specs = list(specs)
    timed = _watermarked(enriched, delay)
    if len(specs) == 1:
        s = specs[0]
        keyed = timed.select("timestamp", "bytes", F.lit(s.type).alias("type"),
                             F.col(s.key).cast("string").alias("id"))
    else:
        branches = F.array(*[F.struct(F.lit(s.type).alias("type"), F.col(s.key).cast("string").alias("id"))
                             for s in specs])
        keyed = timed.select("timestamp", "bytes", F.inline(branches))
    return (keyed.groupBy(F.window("timestamp", width), "type", "id")
            .agg(F.sum("bytes").alias("value"))
            .select(F.col("window.start").alias("timestamp"), "id", "value", "type"))


def stream_quota_breaches(enriched: DataFrame, width: str = "1 hour", delay: str = DEFAULT_DELAY) -> DataFrame:
    """Emails whose usage in a window is strictly above their largest quota,
    emitted once when the window closes: ``timestamp, email, usage, quota``."""
    return (_watermarked(enriched.select("timestamp", "email", "bytes", "quota"), delay)
            .groupBy(F.window("timestamp", width), "email")
            .agg(F.sum("bytes").alias("usage"), F.max("quota").alias("quota"))
            .where(F.col("usage") > F.col("quota"))
            .select(F.col("window.start").alias("timestamp"), "email", "usage", "quota"))


def devices_count_readings(readings: DataFrame) -> DataFrame:
    """Readings of the device-count metric with a known time."""
    return readings.where((F.col("metric") == F.lit(METRIC_DEVICES_COUNT)) & F.col("timestamp").isNotNull())


def stream_devices_by_location(enriched_counts: DataFrame, width: str = "5 minutes",
                               delay: str = DEFAULT_DELAY) -> DataFrame:
    """Device-count statistics per location and window.

    ``enriched_counts`` are device-count readings joined to antennas; the
    watermark follows the metric filter and the join, so other metrics and
    unknown antennas do not advance it.
    """
    return (_watermarked(enriched_counts.select("timestamp", "location", "value"), delay)
            .groupBy("location", F.window("timestamp", width))
            .agg(*device_count_stats())
            .select("location", F.col("window.start").alias("date"),
                    "avg_devices_count", "max_devices_count", "min_devices_count"))
