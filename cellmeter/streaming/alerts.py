"""Quota alerts while an hour is still running.

Usage is followed in order of broker time, the time at which a message reached the
topic. Per email the state holds, for each window, the usage and quota so far and when
the alert was raised. A window is dropped once no message can belong to it any more.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cellmeter.functions.timecols import MICROS_PER_SECOND, window_start

#: Stands for a quota that is not known yet.
NO_QUOTA = -2**63


def quota_alerts(enriched: DataFrame, width_seconds: int = 3600, max_distance_seconds: int = 86_400,
                 delay: str = "10 minutes") -> DataFrame:
    """The moment at which an email's usage in a window first exceeds its quota:
    ``timestamp, email, alerted, usage, quota``, in the micro-batch that brings it about.

    ``enriched`` are device events joined to users, with ``broker_timestamp``. Events
    whose time is further than ``max_distance_seconds`` from it do not count.
    Messages may reach the stream up to ``delay`` behind later ones.

    Messages of equal broker time count together. If a micro-batch ends between them, the
    next one corrects the alert by a second row for the same window and email. The later
    row replaces the earlier, and where ``usage`` is no longer above ``quota`` in it, there
    is no alert.
    """
    distance = max_distance_seconds * MICROS_PER_SECOND
    event, broker = F.unix_micros("timestamp"), F.unix_micros("broker_timestamp")
    rows = (enriched.where(event.between(broker - distance, broker + distance))
            .withWatermark("broker_timestamp", delay)
            .select("broker_timestamp", "email", F.unix_micros(window_start(F.col("timestamp"), width_seconds)).alias("start"),
                    broker.alias("broker"), F.coalesce("bytes", F.lit(0)).alias("bytes"),
                    F.coalesce("quota", F.lit(NO_QUOTA)).alias("quota")))
    open_for = width_seconds * MICROS_PER_SECOND + distance

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        closed = state.getCurrentWatermarkMs() * 1000 - open_for
        windows = {w[0]: w[1:] for w in json.loads(state.get[0]) if w[0] > closed} if state.exists else {}
        steps: dict[tuple[int, int], tuple[int, int]] = {}
        for batch in batches:
            for start, at, sent, allowed in zip(*(batch[c].tolist() for c in ("start", "broker", "bytes", "quota"))):
                before = steps.get((start, at), (0, NO_QUOTA))
                steps[start, at] = before[0] + sent, max(before[1], allowed)
        news = {}
        for start, at in sorted(steps):
            usage, quota, alerted = windows.get(start, (0, NO_QUOTA, None))
            if alerted is not None and at > alerted:
                continue
            sent, allowed = steps[start, at]
            usage, quota = usage + sent, max(quota, allowed)
            exceeded = usage > quota > NO_QUOTA
            if exceeded or alerted is not None:
                news[start] = (start, key[0], at, usage, quota)
            windows[start] = (usage, quota, at if exceeded else None)
        state.update((json.dumps([(start, *window) for start, window in windows.items()]),))
        state.setTimeoutTimestamp((max(windows) + open_for) // 1000)
        if news:
            yield pd.DataFrame(list(news.values()), columns=["start", "email", "at", "usage", "quota"])

    return (rows.groupBy("email")
            .applyInPandasWithState(follow, "start long, email string, at long, usage long, quota long",
                                    "windows string", "append", GroupStateTimeout.EventTimeTimeout)
            .select(F.timestamp_micros("start").alias("timestamp"), "email", F.timestamp_micros("at").alias("alerted"),
                    "usage", "quota"))
