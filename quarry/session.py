"""Spark session settings and shared storage locations.

Every job in the library runs on a plain ``SparkSession``. The settings below
are the ones the jobs rely on: UTC wall time (timestamps carry no zone), ANSI
arithmetic (decimal overflow raises instead of wrapping) and adaptive query
execution (runtime coalescing of shuffle partitions and skew-join splitting).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

#: Session settings the library expects; ``build_session`` applies them.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoints cut lineage for dense keys and merges; once a checkpointed
    # DataFrame is no longer referenced, its files are removed.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (de-duplication fingerprints, per-date totals) kept in
    # RocksDB spills to local disk instead of living on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "quarry", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse folder, where published tables live."""
    location = spark.conf.get("spark.sql.warehouse.dir")
    if location.startswith("file:"):
        location = location[len("file:"):]
    return location


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting names shared storage that survives the loss of
    any executor. When the session leaves it unset (a local run), a folder in
    the warehouse is used and registered, so lineage cutting still works.
    """
    location = spark.conf.get("spark.checkpoint.dir", None)
    if not location:
        location = spark.sparkContext.getCheckpointDir() or os.path.join(warehouse_root(spark), "_checkpoints")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(location)
    return location


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 128 * 1024 * 1024, minimum: int = 200) -> int:
    """A starting shuffle partition count for an input of ``input_bytes``.

    One partition per ``target_bytes`` of input keeps each shuffle partition
    well inside an executor's memory; adaptive execution then coalesces the
    small ones and splits skewed ones at run time. Use it for
    ``spark.sql.adaptive.coalescePartitions.initialPartitionNum`` (or
    ``spark.sql.shuffle.partitions``): 100 TB of input gives about 800,000.
    """
    return max(minimum, -(-input_bytes // target_bytes))
