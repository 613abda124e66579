"""Archiving a decoded event stream as hourly Parquet partitions.

The file sink is exactly-once: it records committed files in the folder's
``_spark_metadata`` log, and a restarted query resumes from its checkpoint
without losing or repeating a record. Readers of the folder follow the log, so
they see only committed files. No watermark applies: late, repeated and
undecodable records are all archived (undecodable ones under null partitions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cellmeter.functions.timecols import with_time_partition_columns
from cellmeter.schemas import HOUR_PARTITION_COLUMNS
from cellmeter.sinks.files import cluster_by_hour


def start_archive(events: DataFrame, path: str, checkpoint: str, query_name: str | None = None,
                  available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Start archiving ``events`` under ``path/year=/month=/day=/hour=``
    (UTC fields of the event time).

    Each micro-batch is grouped by hour first. Otherwise every task would create a file
    for each hour that it meets, and devices with wrong clocks add hundreds of them.

    An archive belongs to one checkpoint: the file sink skips batch numbers that
    its log already holds, so a new checkpoint would lose records. Such a start
    is refused.
    """
    spark = events.sparkSession
    if _exists(spark, f"{path}/_spark_metadata") and not _exists(spark, f"{checkpoint}/metadata"):
        raise ValueError(f"{path} was written with another checkpoint; continue with that one or choose a new folder")
    writer = (cluster_by_hour(with_time_partition_columns(events)).writeStream.format("parquet")
              .option("path", path).option("checkpointLocation", checkpoint)
              .partitionBy(*HOUR_PARTITION_COLUMNS).outputMode("append"))
    if query_name:
        writer = writer.queryName(query_name)
    writer = apply_trigger(writer, available_now, processing_time)
    return writer.start()


def _exists(spark: SparkSession, path: str) -> bool:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(place)


def apply_trigger(writer, available_now: bool, processing_time: str | None):
    """Drain what is available then stop, run on a fixed interval, or (neither)
    run micro-batches back to back."""
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer
