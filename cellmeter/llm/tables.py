"""Intermediate tables in the folder that the whole cluster shares.

A table that several later jobs read is written once, as Parquet under the
session's ``spark.checkpoint.dir``, and read back. That cuts its lineage, so a
lost executor costs at most the reading of files that every executor can reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cellmeter.plans.workspace import new_run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh table named for its purpose, and read back."""
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
