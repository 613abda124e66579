"""Message topics as streaming sources of broker records.

``read_topic`` subscribes to a Kafka topic. ``read_landed_topic`` replays broker
records that were landed as Parquet files (for example by a connector that
copies a topic to object storage); it yields the same columns, so every
downstream function works on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellmeter.schemas import BROKER_RECORD


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
               starting_offsets: str = "latest", **options: str) -> DataFrame:
    """Stream of broker records from a Kafka topic.

    Records are delivered unchanged: ``key, value, topic, partition, offset,
    timestamp, timestampType``. A new query starts at ``starting_offsets``
    (default the latest offset); a restarted one resumes from its checkpoint.
    Extra ``options`` pass through to the Kafka source, such as
    ``maxOffsetsPerTrigger`` or ``kafka.security.protocol``.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for name, value in options.items():
        reader = reader.option(name, value)
    return reader.load().select(*BROKER_RECORD.fieldNames())


def read_landed_topic(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                      latest_first: bool = False) -> DataFrame:
    """Stream of broker records from Parquet files landed in ``folder`` (or matching a path pattern).

    Files are picked up oldest first; ``max_files_per_trigger`` bounds each
    micro-batch. The schema is fixed, so an empty folder still starts.
    """
    reader = (spark.readStream.schema(BROKER_RECORD)
              .option("latestFirst", str(latest_first).lower()))
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
