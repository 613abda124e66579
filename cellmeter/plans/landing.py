"""The landing folder: source tables as the metering jobs receive them.

A landing folder holds one Parquet dataset per source, named
``<table>.parquet``: the two captured message topics (``device_messages``,
``telemetry_messages``, in the broker record layout), the two hourly archives
(``device_archive``, ``telemetry_archive``) and landed copies of the two
operational dimensions (``user_metadata``, ``antenna_metadata``). Every read
uses a fixed schema, so nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellmeter.schemas import ANTENNAS, BROKER_RECORD, USERS
from cellmeter.sources.archive import read_device_archive, read_telemetry_archive
from cellmeter.sources.topics import read_landed_topic

DEVICE_MESSAGES = "device_messages"
TELEMETRY_MESSAGES = "telemetry_messages"
DEVICE_ARCHIVE = "device_archive"
TELEMETRY_ARCHIVE = "telemetry_archive"
USER_METADATA = "user_metadata"
ANTENNA_METADATA = "antenna_metadata"


class Landing:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"

    def device_archive(self) -> DataFrame:
        return read_device_archive(self.spark, self.path(DEVICE_ARCHIVE))

    def telemetry_archive(self) -> DataFrame:
        return read_telemetry_archive(self.spark, self.path(TELEMETRY_ARCHIVE))

    def users(self) -> DataFrame:
        return self.spark.read.schema(USERS).parquet(self.path(USER_METADATA))

    def antennas(self) -> DataFrame:
        return self.spark.read.schema(ANTENNAS).parquet(self.path(ANTENNA_METADATA))

    def messages(self, topic_table: str) -> DataFrame:
        """A captured topic read as a batch of broker records."""
        return self.spark.read.schema(BROKER_RECORD).parquet(self.path(topic_table))

    def message_stream(self, topic_table: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """A captured topic replayed as a stream of broker records.

        File streams read folders or patterns; as a pattern the table's path
        matches it whether it is one file or a folder of many.
        """
        return read_landed_topic(self.spark, f"{self.path(topic_table)[:-1]}[t]",
                                 max_files_per_trigger=max_files_per_trigger)
