"""Hourly reconciliation of archived events that feed no published statistic.

Each report counts, per hour, the archive rows and the part of them that the
enriched totals silently drop (unknown users or antennas, unused metrics,
missing values), so an operator can see how much traffic goes unreported.
Ids of a dimension are de-duplicated before a left join, so an id listed twice
counts as known once and nothing is multiplied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.timecols import window_start
from cellmeter.schemas import METRIC_DEVICES_COUNT, METRIC_STATUS


def _flag_known(rows: DataFrame, dimension: DataFrame) -> DataFrame:
    ids = (dimension.where(F.col("id").isNotNull()).select("id").distinct()
           .withColumn("_known", F.lit(True)))
    return rows.join(ids, on="id", how="left").withColumn("_known", F.coalesce("_known", F.lit(False)))


def usage_reconciliation(archive: DataFrame, users: DataFrame, width_seconds: int = 3600) -> DataFrame:
    """Per hour: all events and bytes, and those of no known user."""
    rows = _flag_known(archive.where(F.col("timestamp").isNotNull()).select("timestamp", "id", "bytes"), users)
    unknown = ~F.col("_known")
    return (rows.groupBy(window_start(F.col("timestamp"), width_seconds).alias("timestamp"))
            .agg(F.count(F.lit(1)).alias("events"), F.sum("bytes").alias("total_bytes"),
                 F.count_if(unknown).alias("unknown_events"),
                 F.sum(F.when(unknown, F.col("bytes"))).alias("unknown_bytes"))
            .select("timestamp", "events", "total_bytes", "unknown_events", "unknown_bytes"))


def telemetry_reconciliation(archive: DataFrame, antennas: DataFrame, width_seconds: int = 3600) -> DataFrame:
    """Per hour: all readings, and those with an unknown antenna, an unused
    metric or no value (a reading may count in several columns)."""
    rows = _flag_known(archive.where(F.col("timestamp").isNotNull()).select("timestamp", "id", "metric", "value"),
                       antennas)
    used_metric = F.col("metric").isin(METRIC_DEVICES_COUNT, METRIC_STATUS)
    return (rows.groupBy(window_start(F.col("timestamp"), width_seconds).alias("timestamp"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_if(~F.col("_known")).alias("unknown_antenna"),
                 F.count_if(~F.coalesce(used_metric, F.lit(False))).alias("other_metric"),
                 F.count_if(F.col("value").isNull()).alias("null_value"))
            .select("timestamp", "readings", "unknown_antenna", "other_metric", "null_value"))


def stream_gap(archived: DataFrame, published: DataFrame, width_seconds: int = 3600) -> DataFrame:
    """Per hour and type, what ``published`` totals lack against those recomputed from the archive.

    Both are byte totals. Windows are missing when their events came after the watermark
    had closed them, or when no later event has closed them yet; bytes are missing from
    published windows too. Totals are counted before the two sides meet, so only a few
    rows per hour are shuffled.
    """
    sides = [(archived, "archive"), (published, "published")]
    counts = [rows.groupBy(window_start(F.col("timestamp"), width_seconds).alias("timestamp"), "type")
              .agg(F.count("*").alias(f"{name}_windows"), F.coalesce(F.sum("value"), F.lit(0)).alias(f"{name}_bytes"))
              for rows, name in sides]
    both = counts[0].join(counts[1], ["timestamp", "type"], "left").na.fill(0)
    return both.select("*", *[(F.col(f"archive_{unit}") - F.col(f"published_{unit}")).alias(f"missing_{unit}")
                              for unit in ("windows", "bytes")])


def held_back_by_hour(events: DataFrame, width_seconds: int = 3600) -> DataFrame:
    """Per hour, the events and bytes that a limit on event times kept out of the streamed totals."""
    return (events.groupBy(window_start(F.col("timestamp"), width_seconds).alias("timestamp"))
            .agg(F.count("*").alias("events"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes")))
