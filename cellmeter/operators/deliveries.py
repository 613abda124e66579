"""Delivery quality of the device topic: resent payloads, which every total counts twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.timecols import window_start


def duplicate_deliveries(decoded: DataFrame, width_seconds: int = 3600) -> DataFrame:
    """Per event-time window: messages, the repeats among them (a payload
    already delivered under another offset) and the bytes those repeats add
    (0 when there are none).

    ``decoded`` holds the raw ``value`` next to the decoded ``timestamp`` and
    ``bytes``; messages without an event time are left out. Payloads are
    compared exactly, in two phases so that raw payloads are not shuffled
    wholesale: first a 64-bit hash of each payload is counted per window
    (a shuffle of small keys, combined before the shuffle); then only the
    messages whose hash occurs more than once are grouped by their full
    payload, which separates hash collisions from true copies.
    """
    timed = (decoded.where(F.col("timestamp").isNotNull())
             .select("value", "bytes", window_start(F.col("timestamp"), width_seconds).alias("window"),
                     F.xxhash64("value").alias("digest")))
    per_digest = timed.groupBy("window", "digest").agg(F.count(F.lit(1)).alias("n"))
    messages = per_digest.groupBy("window").agg(F.sum("n").alias("messages"))
    repeated_digests = per_digest.where(F.col("n") > 1).select("window", "digest")
    candidates = timed.join(repeated_digests, on=["window", "digest"], how="left_semi")
    copies = candidates.groupBy("window", "value", "bytes").agg(F.count(F.lit(1)).alias("n"))
    extra = F.col("n") - F.lit(1)
    repeats = copies.groupBy("window").agg(F.sum(extra).alias("duplicate_messages"),
                                           F.sum(extra * F.col("bytes")).alias("duplicate_bytes"))
    return (messages.join(repeats, on="window", how="left")
            .select(F.col("window").alias("timestamp"), "messages",
                    F.coalesce("duplicate_messages", F.lit(0)).cast("bigint").alias("duplicate_messages"),
                    F.coalesce("duplicate_bytes", F.lit(0)).cast("bigint").alias("duplicate_bytes")))
