"""Output folders for job runs, inside the cluster's shared checkpoint folder.

Jobs that publish tables, archives or streaming checkpoints need a folder
every executor can reach. It is taken from the session's
``spark.checkpoint.dir`` (or the context's checkpoint directory); there is no
fallback to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of ``name`` under the shared root."""
    return f"{shared_root(spark)}/cellmeter/{name}-{uuid.uuid4().hex[:12]}"
