"""Archiving the device messages that the archive's stream has missed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.functions.decode import decode_device_events
from cellmeter.functions.timecols import with_time_partition_columns
from cellmeter.operators.offsets import mark_archived, missed_runs
from cellmeter.sinks.archive import RewritableArchive
from cellmeter.sinks.runs import filed_under

#: How the archive names recovered messages among the inputs of its hours: topic, partition, first and last offset.
RECOVERED = r"^offsets:(.*):(\d+):(\d+)-(\d+)$"


def recovered_ranges(spark: SparkSession, archive: RewritableArchive) -> DataFrame:
    """The offset ranges that earlier recoveries have added to ``archive``."""
    part = lambda i: F.regexp_extract("input", RECOVERED, i)
    return archive.runs.inputs(spark).where(F.col("input").rlike(RECOVERED)).select(
        part(1).alias("topic"), part(2).cast("int").alias("partition"), part(3).cast("long").alias("first_offset"),
        part(4).cast("long").alias("last_offset"))


def recover(spark: SparkSession, messages: DataFrame, ranges: DataFrame, archive: RewritableArchive) -> DataFrame:
    """Archives those ``messages`` of the topic that are in none of ``ranges``; returns the gaps that it filled.

    ``ranges`` are the offsets that the stream has archived, as the progress of its query
    reports them for every micro-batch. The archive notes the recovered ranges at the same
    moment as it takes the messages, so running this again finds nothing to do.
    """
    known = ranges.select("topic", "partition", "first_offset", "last_offset").unionByName(recovered_ranges(spark, archive))
    marked = mark_archived(messages, known)
    gaps = missed_runs(marked)
    rows = with_time_partition_columns(decode_device_events(marked.where(~F.col("archived"))))
    hours = filed_under(rows)
    if hours:
        name = F.format_string("offsets:%s:%d:%d-%d", "topic", "partition", "first_offset", "last_offset")
        archive.rewrite(spark, hours, lambda held: held.unionByName(rows.select(*held.columns)),
                        inputs=gaps.select(F.lit(hours[0]).cast("long").alias("hour"), name.alias("input")))
    return gaps
