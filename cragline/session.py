"""Session-level helpers: where jobs may keep intermediate files."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster configuration.

    Jobs that cut lineage or keep streaming progress write below this folder,
    which must be visible to every executor (HDFS, object store, shared
    mount). It is read from the session; only a local-mode session without
    the setting gets a fresh folder on this machine.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured and spark.sparkContext.master.startswith("local"):
        # In local mode every task runs on this machine, so a local folder is
        # shared by all of them; it is recorded on the session for reuse.
        configured = tempfile.mkdtemp(prefix="cragline-checkpoints-")
        spark.conf.set(CHECKPOINT_KEY, configured)
    if not configured:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; configure a shared folder for checkpoints"
        )
    return configured.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the shared checkpoint folder for one run."""
    return f"{checkpoint_dir(spark)}/cragline-{label}-{uuid.uuid4().hex[:12]}"


def enable_checkpoints(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint()`` at the configured shared folder."""
    folder = checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
