"""Gaps in what was archived from a message topic.

Messages are numbered by offset within each topic partition. A partition is searched in
ranges of ``RANGE`` offsets, each in a task of its own, however long the partition is.
Two pieces of a gap that a border between ranges cuts apart are recognised by the number
of archived messages before them, which is the same for both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGE = 1_000_000
PARTITION = ["topic", "partition"]


def mark_archived(messages: DataFrame, ranges: DataFrame, width: int = RANGE) -> DataFrame:
    """``messages`` with ``archived``: whether any of the ``ranges`` (``topic, partition, first_offset, last_offset``,
    both ends included) holds their offset."""
    parts = ranges.select(*[F.col(c).alias(f"_{c}") for c in PARTITION], "first_offset", "last_offset", F.explode(F.sequence(
        F.floor(F.col("first_offset") / width), F.floor(F.col("last_offset") / width))).alias("_range"))
    held = ((F.col("topic") == F.col("_topic")) & (F.col("partition") == F.col("_partition"))
            & (F.floor(F.col("offset") / width) == F.col("_range")) & F.col("offset").between(F.col("first_offset"), F.col("last_offset")))
    return (messages.join(parts, held, "left_semi").withColumn("archived", F.lit(True))
            .unionByName(messages.join(parts, held, "left_anti").withColumn("archived", F.lit(False))))


def missed_runs(messages: DataFrame, width: int = RANGE) -> DataFrame:
    """The longest runs of messages that are not ``archived``, in offset order per partition:
    ``topic, partition, first_offset, last_offset, messages, started, ended``.

    Offsets without a message neither make nor break a run. ``started`` and ``ended`` are
    the run's earliest and latest broker time.
    """
    rows = messages.select(*PARTITION, "offset", "timestamp", "archived", F.floor(F.col("offset") / width).alias("range"))
    before = F.count_if("archived").over(Window.partitionBy(*PARTITION, "range").orderBy("offset"))
    pieces = (rows.withColumn("before", before).where(~F.col("archived")).groupBy(*PARTITION, "range", "before")
              .agg(F.min("offset").alias("first"), F.max("offset").alias("last"), F.count("*").alias("n"),
                   F.min("timestamp").alias("start"), F.max("timestamp").alias("end")))
    earlier = Window.partitionBy(*PARTITION).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (rows.groupBy(*PARTITION, "range").agg(F.count_if("archived").alias("n_archived"))
              .select(*PARTITION, "range", F.coalesce(F.sum("n_archived").over(earlier), F.lit(0)).alias("earlier")))
    return (pieces.join(ranges, [*PARTITION, "range"]).groupBy(*PARTITION, (F.col("before") + F.col("earlier")).alias("gap"))
            .agg(F.min("first").alias("first_offset"), F.max("last").alias("last_offset"), F.sum("n").alias("messages"),
                 F.min("start").alias("started"), F.max("end").alias("ended")).drop("gap"))
