"""Spark session settings and the shared folder for written tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution (runtime
# coalescing, broadcast conversion and skew splitting), and Arrow transfer.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "matchframe",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for written tables and snapshots.

    Taken from ``matchframe.warehouse.dir`` when set, else from the cluster's
    checkpoint folder (``spark.checkpoint.dir``). Both name storage every
    executor can reach, so written tables survive the loss of any executor.
    """
    conf = spark.conf
    root = conf.get("matchframe.warehouse.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir() or conf.get("spark.checkpoint.dir", None)
        if root:
            root = root.rstrip("/") + "/matchframe"
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "no shared folder: set spark.checkpoint.dir (or matchframe.warehouse.dir)")
        # A local session runs every task on this machine, so a fresh folder
        # here is shared by all of them; it becomes the session's checkpoint folder.
        local = tempfile.mkdtemp(prefix="matchframe-")
        spark.sparkContext.setCheckpointDir(local)
        root = spark.sparkContext.getCheckpointDir().rstrip("/") + "/matchframe"
    return root.rstrip("/")
