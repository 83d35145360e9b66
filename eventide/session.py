"""Spark session and shared storage helpers.

Jobs that store tables or cut lineage write under the shared folder named by
``spark.checkpoint.dir``. The setting is read from the running session; it is
never replaced when set, because on a cluster it names storage every executor
can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "eventide", conf: dict | None = None) -> SparkSession:
    """Return a session with the settings these jobs are tuned for.

    AQE coalesces small shuffle partitions and splits skewed join partitions at
    run time; the session time zone is UTC because days are UTC days.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints.

    Taken from ``spark.checkpoint.dir`` or the context's checkpoint directory.
    Raises when neither is set: a machine-local fallback would break on a
    cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/eventide/{label}-{uuid.uuid4().hex[:12]}"
