"""Byte totals per key and event-time window, and hourly quota breaches.

Every total is a sum of ``bytes`` per key and tumbling, epoch-aligned,
half-open window, labelled by the window start and shaped in long format as
``timestamp, id, value, type``. A null key is its own group; keys compare as
exact text. ``sum`` skips nulls, is null when every input is null, and raises
on 64-bit overflow (ANSI mode) rather than wrapping.

Several totals over the same events are computed in one pass: each event is
expanded into one (type, key, window) row per total and a single aggregation
groups them, so the input is scanned and joined once and shuffled once. Partial
aggregation before the shuffle collapses hot keys (a busy antenna or user) to
one row per task and window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.timecols import window_start
from cellmeter.schemas import TYPE_BY_ANTENNA, TYPE_BY_APP, TYPE_BY_EMAIL, TYPE_BY_USER


@dataclass(frozen=True)
class TotalSpec:
    """One byte total: its ``type`` tag, the key column and the window width."""

    type: str
    key: str
    width_seconds: int


# Hourly batch totals (bytes_hourly). The antenna total uses 30-second windows.
ANTENNA_30S = TotalSpec(TYPE_BY_ANTENNA, "antenna_id", 30)
EMAIL_1H = TotalSpec(TYPE_BY_EMAIL, "email", 3600)
APP_1H = TotalSpec(TYPE_BY_APP, "app", 3600)
ANTENNA_1H = TotalSpec(TYPE_BY_ANTENNA, "antenna_id", 3600)
HOURLY_TOTALS = (ANTENNA_30S, EMAIL_1H, APP_1H)

# Five-minute totals (the bytes table).
ANTENNA_5M = TotalSpec(TYPE_BY_ANTENNA, "antenna_id", 300)
USER_5M = TotalSpec(TYPE_BY_USER, "id", 300)
APP_5M = TotalSpec(TYPE_BY_APP, "app", 300)
FIVE_MINUTE_TOTALS = (ANTENNA_5M, USER_5M, APP_5M)


def byte_totals(events: DataFrame, specs: tuple[TotalSpec, ...] | list[TotalSpec],
                quota_for: str | None = None, by: list[str] | None = None) -> DataFrame:
    """Byte totals for each spec over ``events``, as ``timestamp, id, value, type``.

    With ``by``, columns of ``events`` that come first in the result, totals are
    kept apart by their values; ``merge_totals`` adds them up again.

    Rows with a null ``timestamp`` are dropped. When ``quota_for`` names a type
    tag, a ``quota`` column is added holding the largest quota among that
    total's rows (null for the other types), so quota breaches can be read off
    the same aggregation.
    """
    specs, by = list(specs), by or []
    timed = events.where(F.col("timestamp").isNotNull())
    carry_quota = quota_for is not None
    if len(specs) == 1 and not carry_quota and not by:
        s = specs[0]
        return (timed.groupBy(window_start(F.col("timestamp"), s.width_seconds).alias("timestamp"),
                              F.col(s.key).cast("string").alias("id"))
                .agg(F.sum("bytes").alias("value"))
                .select("timestamp", "id", "value", F.lit(s.type).alias("type")))
    # Each distinct width's window start is computed once, before expansion.
    widths = sorted({s.width_seconds for s in specs})
    keys = sorted({s.key for s in specs})
    timed = timed.select(*by, "bytes", *keys, *(["quota"] if carry_quota else []),
                         *[window_start(F.col("timestamp"), w).alias(f"_start_{w}") for w in widths])
    branches = []
    for s in specs:
        fields = [F.lit(s.type).alias("type"), F.col(s.key).cast("string").alias("id"),
                  F.col(f"_start_{s.width_seconds}").alias("timestamp")]
        if carry_quota:
            quota = F.col("quota") if s.type == quota_for else F.lit(None).cast("bigint")
            fields.append(quota.alias("quota"))
        branches.append(F.struct(*fields))
    expanded = timed.select(*by, "bytes", F.inline(F.array(*branches)))
    aggs = [F.sum("bytes").alias("value")]
    if carry_quota:
        aggs.append(F.max("quota").alias("quota"))
    out = expanded.groupBy(*by, "type", "id", "timestamp").agg(*aggs)
    cols = by + ["timestamp", "id", "value", "type"] + (["quota"] if carry_quota else [])
    return out.select(*cols)


def merge_totals(parts: DataFrame) -> DataFrame:
    """Totals of each window from parts that were summed apart, with the largest ``quota``."""
    return (parts.groupBy("timestamp", "id", "type").agg(F.sum("value").alias("value"), F.max("quota").alias("quota"))
            .select("timestamp", "id", "value", "type", "quota"))


def quota_breaches(events: DataFrame, width_seconds: int = 3600) -> DataFrame:
    """Emails whose usage in a window is strictly above their quota.

    ``events`` are enriched device events. Per email and window, usage is the
    sum of bytes and quota the largest quota, so ids sharing an email pool
    their usage against the largest allowance. A null usage or quota never
    breaches; each window stands alone.
    """
    return (events.where(F.col("timestamp").isNotNull())
            .groupBy(window_start(F.col("timestamp"), width_seconds).alias("timestamp"), F.col("email"))
            .agg(F.sum("bytes").alias("usage"), F.max("quota").alias("quota"))
            .where(F.col("usage") > F.col("quota"))
            .select("timestamp", "email", "usage", "quota"))


def breaches_from_totals(totals: DataFrame, email_type: str = TYPE_BY_EMAIL) -> DataFrame:
    """Quota breaches read off ``byte_totals(..., quota_for=email_type)``."""
    return (totals.where((F.col("type") == F.lit(email_type)) & (F.col("value") > F.col("quota")))
            .select("timestamp", F.col("id").alias("email"), F.col("value").alias("usage"), "quota"))
