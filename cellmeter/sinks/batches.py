"""Result tables that streaming queries fill micro-batch by micro-batch.

Each batch lands in a folder of its own, with dynamic overwrite: ``foreachBatch`` is
at-least-once, and a restarted query that runs its last batch again replaces that
batch and nothing else. A query that starts again with a new checkpoint publishes its
results once more in new batches. In a table with keys, readers see only the row of
each key that was published last, so such a replay doubles nothing.

``merge`` gathers what many batches left into few files, sorted by hour. Readers then
take the merged rows and the batches since. The merged batches' files stay on disk,
unread; ``merged_files`` lists them for whoever manages the storage.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellmeter.functions.timecols import hour_number, with_time_partition_columns
from cellmeter.sinks.files import read_table
from cellmeter.sinks.runs import HourRuns, covered, filed_under, new_rows

#: When a row was published, in nanoseconds since the epoch.
PUBLISHED = T.StructField("published", T.LongType())


class BatchTable:
    """The table at ``path``. ``keys`` name the columns that tell its rows apart; without them every row counts.

    Several queries may share a table. Each is known by a name and by the id that it
    keeps in its checkpoint.
    """

    def __init__(self, path: str, schema: T.StructType, keys: list[str] | None = None, time_column: str = "timestamp"):
        self.path, self.schema, self.keys, self.time_column = path, schema, keys, time_column
        self.merged = HourRuns(path, {"merged": T.StructType([*schema, PUBLISHED])})

    def write_batch(self, rows: DataFrame, writer: str, batch_id: int) -> None:
        (rows.select(*self.schema.fieldNames(), F.lit(time.time_ns()).alias("published"), F.lit(writer).alias("writer"),
                     F.lit(batch_id).cast("bigint").alias("batch"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("writer", "batch").parquet(f"{self.path}/batches"))

    def batch_writer(self, writer: str):
        """A ``foreachBatch`` function writing to this table as ``writer``."""
        def write(rows: DataFrame, batch_id: int) -> None:
            query = rows.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
            self.write_batch(rows, f"{writer}-{query}" if query else writer, batch_id)
        return write

    def _latest(self, rows: DataFrame) -> DataFrame:
        if not self.keys:
            return rows
        others = [c for c in [*self.schema.fieldNames(), "published"] if c not in self.keys]
        return (rows.groupBy(*self.keys).agg(F.max_by(F.struct(*others), "published").alias("last"))
                .select(*self.keys, "last.*"))

    def _parts(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """The merged rows, with partition fields, and those of later batches."""
        merged, files = self.merged.read(spark, "merged"), self.merged.inputs(spark)
        schema = T.StructType([*self.schema, PUBLISHED, T.StructField("writer", T.StringType()), T.StructField("batch", T.LongType())])
        path = f"{self.path}/batches"
        return merged, new_rows(read_table(spark, path, schema), path, files).drop("writer", "batch")

    def read(self, spark: SparkSession) -> DataFrame:
        merged, later = self._parts(spark)
        return self._latest(merged.select(*later.columns).unionByName(later)).select(*self.schema.fieldNames())

    def merge(self, spark: SparkSession) -> None:
        """Merges the batches published since the last merge into the hours that they touch.

        Readers see no change, also while it runs or if it fails, and queries may go on
        publishing. One merge at a time.
        """
        self._merge(spark, F.lit(True))

    def _merge(self, spark: SparkSession, kept: Column) -> None:
        if not self.keys:
            raise ValueError("only a table with keys can be merged: a batch that ran again would count twice")
        later = with_time_partition_columns(self._parts(spark)[1], self.time_column)
        hours = filed_under(later)
        if hours:
            merged = self.merged.read(spark, "merged", self.merged.current(spark, hours))
            rows = self._latest(merged.select(*later.columns).unionByName(later)
                                .select(*self.schema.fieldNames(), "published")).where(kept)
            self.merged.publish({"merged": with_time_partition_columns(rows, self.time_column)}, covered(later, hour_number()))

    def merged_files(self, spark: SparkSession) -> DataFrame:
        """``(input)``: the files of batches that no reader needs any more."""
        return self.merged.inputs(spark)

    def remove(self, spark: SparkSession, gone: Column) -> None:
        """Removes the rows that meet the condition ``gone``, rewriting only the hours that hold some or have new batches."""
        kept = ~F.coalesce(gone, F.lit(False))
        self._merge(spark, kept)  # hours with new batches are written once, without the rows
        rows = self.merged.read(spark, "merged")
        self.merged.rewrite(spark, filed_under(rows.where(gone)), {"merged": lambda rows: rows.where(kept)})
