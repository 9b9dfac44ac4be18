"""Session settings the jobs rely on, and the shared work folder they write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: wall-clock timestamps in UTC and runtime re-planning (skew
# split, partition coalescing, broadcast of small sides).
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Whole texts reach Python in small batches: building large Arrow batches costs far more.
    "spark.sql.execution.arrow.maxBytesPerBatch": "262144b",
}

# Stat documents take up to 18 times their shuffled size once their metrics are typed, so tasks get
# small shares of them.  Large ones would spill.
STAT_TABLES_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}


def configure(spark: SparkSession, settings: dict[str, str] = REQUIRED_CONF) -> SparkSession:
    """Apply the settings the jobs depend on to a session supplied by the caller."""
    for key, value in settings.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Raises when a cluster session names none: every executor must see the folder, so
    the jobs never fall back to a machine-local folder there.  In local mode, where
    all executors share this machine, a fresh local folder is used and recorded.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        # Local mode runs every executor in this process, so a local folder is shared.
        root = tempfile.mkdtemp(prefix="arenastat-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared checkpoint folder, unique per call."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
