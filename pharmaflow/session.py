"""Session helpers: a tuned local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def local_session(app: str = "pharmaflow", cores: int | str = "*", shuffle_partitions: int = 8,
                  driver_memory: str = "8g") -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", driver_memory))
    for key, value in _DEFAULT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's shared work folder, ``spark.checkpoint.dir``.

    The setting is read from the session. Only a local-mode session without one gets a fresh
    folder of its own, because there the machine's disk is the whole cluster; a cluster session
    without the setting is an error, since a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running pharmaflow jobs")
    folder = tempfile.mkdtemp(prefix="pharmaflow-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def _shared_root(spark: SparkSession) -> str:
    configured = (spark.conf.get("pharmaflow.output.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
                  or spark.sparkContext.getConf().get("spark.checkpoint.dir", None))
    return configured or ensure_checkpoint_dir(spark)


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared work folder for one job's outputs or state."""
    return os.path.join(_shared_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def output_dir(spark: SparkSession, name: str) -> str:
    """A new output folder ``<pharmaflow.output.dir or checkpoint dir>/outputs/<name>-<run>``.

    Every run gets its own, so the result of an earlier run, or of another user, stays readable.
    """
    return os.path.join(_shared_root(spark), "outputs", f"{name}-{uuid.uuid4().hex[:12]}")
