"""Antenna health statistics over telemetry readings.

Readings carry a ``metric`` name and an integer ``value``: a connected-device
count for ``devices_count``, or a status code for ``status`` (1 enabled,
0 disabled, -1 error; other codes occur). Metric names compare exactly, case
included. Windows are tumbling, epoch-aligned and half-open; the result column
``date`` holds the window start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.functions.timecols import MICROS_PER_SECOND, window_start
from cellmeter.schemas import (METRIC_DEVICES_COUNT, METRIC_STATUS, STATUS_DISABLED, STATUS_ENABLED,
                               STATUS_ERROR)


def _metric(readings: DataFrame, metric: str) -> DataFrame:
    return readings.where((F.col("metric") == F.lit(metric)) & F.col("timestamp").isNotNull())


def device_count_stats() -> list:
    """Mean (rounded half up), largest and smallest device count of a group;
    all null when every value is null."""
    return [
        F.round(F.avg("value")).cast("bigint").alias("avg_devices_count"),
        F.max("value").alias("max_devices_count"),
        F.min("value").alias("min_devices_count"),
    ]


def devices_by_location(enriched: DataFrame, width_seconds: int = 3600) -> DataFrame:
    """Device-count statistics per location and window.

    ``enriched`` are readings joined to antennas (``location`` present).
    Locations compare as exact text and a null location is its own group.
    """
    return (_metric(enriched, METRIC_DEVICES_COUNT)
            .groupBy(F.col("location"), window_start(F.col("timestamp"), width_seconds).alias("date"))
            .agg(*device_count_stats())
            .select("location", "date", "avg_devices_count", "max_devices_count", "min_devices_count"))


def error_antennas_by_model(enriched: DataFrame, width_seconds: int = 3600) -> DataFrame:
    """Distinct antennas with at least one error status, per model, version and window.

    The distinct count is planned as a two-level aggregation, so an antenna
    reporting many errors collapses to one row per task before the shuffle.
    """
    errors = _metric(enriched, METRIC_STATUS).where(F.col("value") == F.lit(STATUS_ERROR))
    return (errors
            .groupBy("model", "version", window_start(F.col("timestamp"), width_seconds).alias("date"))
            .agg(F.count_distinct("id").alias("antennas_num"))
            .select("model", "version", "antennas_num", "date"))


def known_antenna_readings(readings: DataFrame, antennas: DataFrame) -> DataFrame:
    """Readings whose antenna id is listed in ``antennas`` (a semi-join: each
    reading at most once, however often its antenna is listed)."""
    known = antennas.where(F.col("id").isNotNull()).select("id")
    return readings.join(known, on="id", how="left_semi")


def status_percent(readings: DataFrame, width_seconds: int = 3600) -> DataFrame:
    """Share of status readings that were enabled, disabled or error, per
    antenna and window, from 0 to 100.

    ``readings`` are those of known antennas, either from
    ``known_antenna_readings`` or enriched; repeated antenna rows repeat the
    numerator and denominator alike, so the shares are the same. Null values
    and unknown codes count in the denominator only.
    """
    status = _metric(readings, METRIC_STATUS)
    n = F.count(F.lit(1))

    def share(code: int):
        return F.lit(100.0) * F.count_if(F.col("value") == F.lit(code)) / n

    return (status
            .groupBy(window_start(F.col("timestamp"), width_seconds).alias("date"), F.col("id"))
            .agg(share(STATUS_ENABLED).alias("enable"), share(STATUS_DISABLED).alias("disable"),
                 share(STATUS_ERROR).alias("error"))
            .select("date", "id", "enable", "disable", "error"))


def readings_by_antenna(readings: DataFrame, antennas: DataFrame, by: list[str], width_seconds: int = 3600) -> DataFrame:
    """What all three statistics need of ``readings``, per known antenna, window and value of ``by``.

    Readings are summed up before the join with ``antennas``, so a busy antenna sends
    one row per task and window through the shuffle. An antenna that is listed twice
    counts twice, as if its readings had been joined one by one.
    """
    value, counted, status = F.col("value"), F.col("metric") == METRIC_DEVICES_COUNT, F.col("metric") == METRIC_STATUS
    count = F.when(counted, value)
    known = antennas.where(F.col("id").isNotNull()).select("id", "model", "version", "location")
    return (readings.where(F.col("timestamp").isNotNull() & F.col("id").isNotNull() & (counted | status))
            .groupBy(*by, window_start(F.col("timestamp"), width_seconds).alias("date"), "id")
            .agg(F.count_if(counted).alias("counts"), F.count(count).alias("counts_known"),
                 F.sum(count.cast("double")).alias("devices"), F.max(count).alias("max_devices"),
                 F.min(count).alias("min_devices"), F.count_if(status).alias("statuses"),
                 *[F.count_if(status & (value == code)).alias(name) for name, code in
                   [("enabled", STATUS_ENABLED), ("disabled", STATUS_DISABLED), ("errors", STATUS_ERROR)]])
            .join(known, "id"))


def merged_device_counts(parts: DataFrame) -> DataFrame:
    """``devices_by_location`` from the parts that ``readings_by_antenna`` made."""
    mean = F.try_divide(F.sum("devices"), F.sum("counts_known"))
    return (parts.where("counts > 0").groupBy("location", "date")
            .agg(F.round(mean).cast("bigint").alias("avg_devices_count"), F.max("max_devices").alias("max_devices_count"),
                 F.min("min_devices").alias("min_devices_count")))


def merged_status_percent(parts: DataFrame) -> DataFrame:
    """``status_percent`` from the parts that ``readings_by_antenna`` made."""
    return (parts.where("statuses > 0").groupBy("date", "id")
            .agg(*[(F.lit(100.0) * F.sum(part) / F.sum("statuses")).alias(name) for name, part in
                   [("enable", "enabled"), ("disable", "disabled"), ("error", "errors")]]))


def merged_error_antennas(parts: DataFrame) -> DataFrame:
    """``error_antennas_by_model`` from the parts that ``readings_by_antenna`` made."""
    return (parts.where("errors > 0").groupBy("model", "version", "date")
            .agg(F.count_distinct("id").alias("antennas_num")).select("model", "version", "antennas_num", "date"))


def antenna_load(events: DataFrame, readings: DataFrame, antennas: DataFrame, width_seconds: int = 3600) -> DataFrame:
    """Bytes carried and mean devices connected, per known antenna and window.

    ``events`` are device events of known and unknown users alike. Both inputs
    are aggregated together before the join with the antennas, so a busy
    antenna sends one row per task and window through the shuffle. A window
    may lack either side, which is then null.
    """
    counts = _metric(readings, METRIC_DEVICES_COUNT)
    none = F.lit(None).cast("bigint")
    rows = (events.where(F.col("timestamp").isNotNull())
            .select(F.col("antenna_id").alias("id"), "timestamp", "bytes", none.alias("value"))
            .unionByName(counts.select("id", "timestamp", none.alias("bytes"), "value")))
    load = (rows.groupBy("id", window_start(F.col("timestamp"), width_seconds).alias("date"))
            .agg(F.sum("bytes").alias("bytes"), F.avg("value").alias("devices")))
    return known_antenna_readings(load, antennas).select(
        "date", "id", "bytes", F.round("devices").cast("bigint").alias("avg_devices_count"),
        (F.col("bytes") / F.nullif(F.col("devices"), F.lit(0.0))).alias("bytes_per_device"))


def error_episodes(readings: DataFrame, range_seconds: int = 86_400) -> DataFrame:
    """When each antenna went into error and when it recovered.

    An episode is an unbroken run of error readings of one antenna. ``ended`` is
    the time of its next reading after the run, null while there is none.
    Readings of one antenna at the same instant count as one, in error if any
    of them is. Readings without id, time or value are left out.

    An antenna's readings are ordered in ranges of ``range_seconds``, each in a task of
    its own. Pieces of an episode that crosses ranges have equally many good readings
    before them, counted over all ranges, and are joined by that number.
    """
    error, by_range = F.col("value") == F.lit(STATUS_ERROR), ["id", "range"]
    span = F.floor(F.unix_micros("timestamp") / (range_seconds * MICROS_PER_SECOND))
    instants = (_metric(readings, METRIC_STATUS).where(F.col("id").isNotNull() & F.col("value").isNotNull())
                .select("id", "timestamp", span.alias("range"), error.alias("error")).repartition(*by_range)
                .groupBy(*by_range, "timestamp").agg(F.bool_or("error").alias("error")))
    by_time = Window.partitionBy(*by_range).orderBy("timestamp")
    pieces = (instants.select("*", F.lead("timestamp").over(by_time).alias("next"),
                              F.count_if(~F.col("error")).over(by_time).alias("good_before"))
              .where("error").groupBy(*by_range, "good_before")
              .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"),
                   F.max_by("next", "timestamp").alias("next"), F.count("*").alias("n")))
    ranges = Window.partitionBy("id").orderBy("range")
    around = (instants.groupBy(*by_range).agg(F.count_if(~F.col("error")).alias("good"), F.min("timestamp").alias("start"))
              .select(*by_range, (F.sum("good").over(ranges) - F.col("good")).alias("earlier"),
                      F.lead("start").over(ranges).alias("following")))
    return (pieces.join(around, by_range).groupBy("id", (F.col("good_before") + F.col("earlier")).alias("episode"))
            .agg(F.min("first").alias("started"), F.max_by(F.coalesce("next", "following"), "last").alias("ended"),
                 F.sum("n").alias("readings"))
            .select("id", "started", "ended", "readings"))
