"""A SparkSession configured for the warehouse jobs.

The settings matter at scale, not on a laptop:

* Adaptive execution re-plans at every shuffle boundary with measured sizes:
  it turns a sort-merge join into a broadcast join only when the measured side
  is under ``autoBroadcastJoinThreshold`` (a size check made by the engine, with
  the sort-merge join as the fallback), coalesces small shuffle partitions and
  splits skewed ones (a hot store, product or orphan order id).
* Shuffles start with many partitions and are coalesced towards
  ``advisoryPartitionSizeInBytes``, so one setting serves every data size.
* Streaming state (deduplication, running counts) lives in RocksDB on local disk
  with checkpoints in the shared folder, not on the JVM heap.
* ANSI mode stays on: a decimal overflow fails the job instead of writing NULL.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

WAREHOUSE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def warehouse_session(app_name: str = "tillroll", master: str | None = None,
                      shuffle_partitions: int | None = None, extra: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with ``WAREHOUSE_CONF`` (plus ``extra``) applied.

    ``shuffle_partitions`` is the initial shuffle width before adaptive
    coalescing; on a large cluster use a few times the total core count.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(WAREHOUSE_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
        conf["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
