"""Session and shared-folder helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "wonlens", **conf: str) -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    This is ``spark.checkpoint.dir``, or the checkpoint folder set on the
    context. Without either there is no folder that all executors see, which is
    an error.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    folder = configured or sc.getCheckpointDir()
    if not folder:
        raise ValueError("no shared folder: set spark.checkpoint.dir to one that the driver and all executors can reach")
    return folder.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that no other run uses (not created here)."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
