"""Event-time helpers: archive partition fields, window starts and hour parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.schemas import HOUR_PARTITION_COLUMNS

MICROS_PER_SECOND = 1_000_000


def utc_hour_fields(ts: Column) -> list[Column]:
    """``year, month, day, hour`` of a timestamp in UTC, null when it is null.

    Computed from epoch microseconds (the UTC day number and the hour of that
    day), so no session time zone or daylight-saving rule is involved, and
    years beyond 9999 keep their true value.
    """
    micros = F.unix_micros(ts)
    day = F.date_from_unix_date(F.floor(micros / F.lit(86_400 * MICROS_PER_SECOND)).cast("int"))
    hour = F.pmod(F.floor(micros / F.lit(3_600 * MICROS_PER_SECOND)), F.lit(24)).cast("int")
    return [
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
        hour.alias("hour"),
    ]


def with_time_partition_columns(events: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Append the UTC calendar fields of ``time_col``, the archive's partition keys."""
    return events.select("*", *utc_hour_fields(F.col(time_col)))


def window_start(ts: Column, width_seconds: int) -> Column:
    """Start of the tumbling, epoch-aligned, half-open window of ``width_seconds``
    that holds ``ts``; null when ``ts`` is null."""
    micros = F.unix_micros(ts)
    width = F.lit(width_seconds * MICROS_PER_SECOND)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def parse_duration(text: str) -> int:
    """Seconds in a duration such as ``"30 seconds"``, ``"5 minutes"`` or ``"1 hour"``."""
    amount, unit = text.strip().split()
    unit = unit.lower().rstrip("s")
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit]
    return int(amount) * scale


def to_utc_hour(instant: str | dt.datetime) -> dt.datetime:
    """An instant with any UTC offset, converted to UTC and truncated to the hour.

    A naive ``datetime`` or offset-less text is taken as UTC.
    """
    if isinstance(instant, str):
        instant = dt.datetime.fromisoformat(instant.replace("Z", "+00:00"))
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=dt.timezone.utc)
    return instant.astimezone(dt.timezone.utc).replace(minute=0, second=0, microsecond=0)


def hour_predicate(hour: dt.datetime, prefix: str = "") -> Column:
    """Equality on the four partition columns for one UTC hour; rows with null
    partition fields never match."""
    values = [hour.year, hour.month, hour.day, hour.hour]
    cond = None
    for name, value in zip(HOUR_PARTITION_COLUMNS, values):
        term = F.col(prefix + name) == F.lit(value)
        cond = term if cond is None else cond & term
    return cond


def hour_number(prefix: str = "") -> Column:
    """Hours since the Unix epoch of the partition named by ``year, month, day,
    hour``; null when any of them is null."""
    day = F.make_date(F.col(prefix + "year"), F.col(prefix + "month"), F.col(prefix + "day"))
    return F.unix_date(day).cast("bigint") * F.lit(24) + F.col(prefix + "hour")


def hours_since_epoch(instant: str | dt.datetime | int) -> int:
    """The UTC hour holding ``instant`` as hours since the Unix epoch (an
    integer is taken as already being one)."""
    if isinstance(instant, int):
        return instant
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return int((to_utc_hour(instant) - epoch).total_seconds()) // 3600


def hour_range_predicate(start: str | dt.datetime | int, end: str | dt.datetime | int, prefix: str = "") -> Column:
    """Partition hours from ``start``'s up to, not including, ``end``'s (UTC
    instants, or hours since the epoch); rows with null partition fields
    never match."""
    n = hour_number(prefix)
    return (n >= F.lit(hours_since_epoch(start))) & (n < F.lit(hours_since_epoch(end)))


def in_hours(hours: list[int | None]) -> Column:
    """Rows filed under one of ``hours`` (hours since the epoch); None stands for rows with a null partition field."""
    listed = ", ".join(f"{h}L" for h in hours if h is not None)  # as one text: a column for each hour takes long to build
    filed = F.expr(f"unix_date(make_date(year, month, day)) * 24L + hour IN ({listed})") if listed else F.lit(False)
    return F.coalesce(filed, F.lit(False)) | hour_number().isNull() if None in hours else filed
