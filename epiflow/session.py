"""Session helpers: sensible defaults and the shared checkpoint folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "epiflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that need scratch space (stream checkpoints, materialised
    intermediate tables) put it under this folder so that it survives the
    loss of any executor.  The setting is read from the session; it must be
    set by whoever runs the job; without it, a folder in the session's
    warehouse is used.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        # Without a named checkpoint folder, use the session's table storage,
        # which a cluster keeps on its shared file system.
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_epiflow_checkpoints"
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use ``spark.checkpoint.dir`` if the cluster names one, else ``fallback``.

    Only meant for local runs and tests, where no shared folder exists.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        os.makedirs(fallback, exist_ok=True)
        spark.conf.set("spark.checkpoint.dir", fallback)
        root = fallback
    spark.sparkContext.setCheckpointDir(root)
    return root
