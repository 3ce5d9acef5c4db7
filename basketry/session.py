"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings the operators are tuned for.  Adaptive execution re-plans joins and
# shuffle partition counts from runtime sizes and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Blocked similarity search ships one block pair per Arrow row; keep batches small.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
}


def build_session(master: str | None = None, app_name: str = "basketry",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and outputs below it, so every executor can
    read them.  The setting must be present; the session owner decides where it
    points.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if path is None:
        path = sc.getConf().get("spark.checkpoint.dir", None)
    if path is None:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return path


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the shared folder for one run of one job."""
    root = shared_dir(spark)
    return os.path.join(root, "basketry", f"{label}-{uuid.uuid4().hex[:12]}")
