"""Session settings the metering jobs rely on.

Apply them when building the session (some, such as the state store, cannot
change once a streaming query has started with a checkpoint):

    builder = SparkSession.builder
    for key, value in session.settings().items():
        builder = builder.config(key, value)
"""

from __future__ import annotations

STATE_STORE_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def settings(shuffle_partitions: int | None = None, rocksdb_state: bool = True) -> dict[str, str]:
    """Recommended configuration.

    - UTC session time zone, so rendered times and any session-dependent
      function agree with the UTC partitions.
    - ANSI mode, so a 64-bit overflow in a byte sum fails instead of wrapping.
    - Adaptive execution with partition coalescing, skew-join splitting and
      rebalance splitting, for hot antennas and users and for partitioned writes.
    - RocksDB state store: the per-user streaming state grows with the number
      of active subscribers and is kept off the JVM heap. Changelog
      checkpointing makes each micro-batch commit write only the changed
      keys; full snapshots are uploaded in the background.
    - ``shuffle_partitions`` sizes both batch shuffles and the state of a new
      streaming query; a query's checkpoint fixes the number at first start.
    """
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.streaming.noDataMicroBatches.enabled": "true",
    }
    if rocksdb_state:
        conf["spark.sql.streaming.stateStore.providerClass"] = STATE_STORE_ROCKSDB
        conf["spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"] = "true"
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    return conf
