"""Session set-up and the shared work folder jobs write into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "roadlens",
                  shuffle_partitions: int = 200, extra: dict | None = None) -> SparkSession:
    """A session tuned for roadlens jobs: UTC clock, adaptive execution, no UI.

    ``shuffle_partitions`` is the starting partition count of shuffles;
    adaptive execution coalesces small ones, so on a cluster set it high
    enough that the largest shuffle's partitions fit in executor memory.
    Streaming state is partitioned by it and fixed at a query's first start.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        # Sensors that repeat a field send the last value as the valid one.
        .config("spark.sql.variant.allowDuplicateKeys", "true")
        # Streaming state (dedup hashes, live aggregates) lives in RocksDB on
        # local disk instead of the JVM heap, so it can outgrow memory.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that write (snapshots, history, landed lakes, stream checkpoints) put
    their output below it when the caller gives no explicit path.  The folder
    must be visible to every executor, so a machine-local default is never
    invented here.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path and sc.master.startswith("local"):
            # A single-machine session: its own temporary folder is shared by
            # every task it runs.
            path = tempfile.mkdtemp(prefix="roadlens-ckpt-")
        if not path:
            raise RuntimeError(
                "no checkpoint folder: set spark.checkpoint.dir or call "
                "SparkContext.setCheckpointDir with a folder shared by the cluster")
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir() or path
    return path.rstrip("/")


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/roadlens/{job}/{uuid.uuid4().hex}"
