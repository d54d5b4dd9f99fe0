"""Session settings and shared working folders."""

from __future__ import annotations

import sys
import tempfile
import uuid

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Settings the jobs are tuned for. Arrow batches stay small because one row
# carries a whole stored page, which can exceed 100 KB.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings of :data:`RECOMMENDED_CONF` to a session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def ship_package() -> None:
    """Let Python workers unpickle this package's functions without installing it."""
    cloudpickle.register_pickle_by_value(sys.modules["hirelens"])


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by the session's checkpoint directory.

    Jobs keep their intermediate tables and checkpoints there, so it must be
    reachable from every executor. Only a local-mode session without one gets
    a fresh folder of its own; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "no shared folder: set spark.checkpoint.dir to a folder all executors reach"
            )
        path = tempfile.mkdtemp(prefix="hirelens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run below the shared folder."""
    return f"{shared_dir(spark)}/hirelens/{name}/{uuid.uuid4().hex}"
