"""Moves of subscribers between antennas."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.functions.timecols import MICROS_PER_SECOND


def handovers(events: DataFrame, max_gap_seconds: int = 3600, range_seconds: int = 86_400) -> DataFrame:
    """How often subscribers moved from one antenna to another: ``from_antenna, to_antenna, moves, subscribers``.

    A move is two events in a row of one user at different antennas, at most
    ``max_gap_seconds`` apart. Events at the same instant are ordered by antenna, so
    repeated events stand side by side and add no move. Events without user, antenna
    or time are left out.

    A user's events are ordered in ranges of ``range_seconds``, each in a task of its
    own. Events that a move may follow after the end of their range are copied to the
    next one, where they only serve as predecessors.
    """
    width, gap = range_seconds * MICROS_PER_SECOND, max_gap_seconds * MICROS_PER_SECOND
    time, in_order = F.col("time"), Window.partitionBy("id", "range").orderBy("time", "antenna_id")
    own = F.floor(time / width)
    steps = (events.where(F.col("id").isNotNull() & F.col("antenna_id").isNotNull() & F.col("timestamp").isNotNull())
             .select("id", "antenna_id", F.unix_micros("timestamp").alias("time"))
             .select("*", F.explode(F.sequence(own, F.floor((time + gap) / width))).alias("range"))
             .select("id", "time", (F.col("range") == own).alias("own"), F.col("antenna_id").alias("to_antenna"),
                     F.lag("antenna_id").over(in_order).alias("from_antenna"), F.lag("time").over(in_order).alias("before")))
    moved = F.col("own") & (F.col("from_antenna") != F.col("to_antenna")) & (time - F.col("before") <= gap)
    return (steps.where(moved).groupBy("from_antenna", "to_antenna", "id").agg(F.count("*").alias("n"))
            .groupBy("from_antenna", "to_antenna").agg(F.sum("n").alias("moves"), F.count("*").alias("subscribers")))
