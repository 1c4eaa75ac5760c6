"""Session settings and scratch locations.

Jobs that persist state (ledgers, buffers, stream checkpoints) write below
the cluster's shared checkpoint folder, read from ``spark.checkpoint.dir``.
The library never invents a machine-local folder: on a cluster that setting
must name shared storage.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "eventrail", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC time, AQE on, no UI.

    ``checkpoint_dir`` (shared storage on a cluster) must be given here or in
    the cluster's defaults: Spark does not allow changing it on a running session.
    """
    builder = SparkSession.builder.appName(app_name)
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_KEY, checkpoint_dir)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state."
                       "RocksDBStateStoreProvider")
               .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
                       "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, as configured.

    On a cluster the setting is required. A local-mode session without one
    (a single machine, as in tests) gets a fresh temporary folder, recorded
    as the context's checkpoint folder so later jobs reuse it.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; point it at shared storage "
                "(for example an HDFS or object-store folder) when the session is "
                "built, before running jobs that keep state")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="eventrail-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, job: str) -> str:
    """A fresh folder name under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
