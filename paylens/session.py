"""Session settings the jobs rely on, and the shared folder for durable state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall-clock times, adaptive execution (partition
# coalescing and skew-join splitting at run time) and ANSI arithmetic.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "paylens", extra: dict | None = None) -> SparkSession:
    """A session with the job settings; on a cluster, pass the cluster's master."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(JOB_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    # Recording the Python line of every column takes a fifth of the time that plans take to build.
    conf["spark.python.sql.dataFrameDebugging.enabled"] = "false"
    # Stored states of iterative jobs go once nothing refers to them any more.
    conf["spark.cleaner.referenceTracking.cleanCheckpoints"] = "true"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_job_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs assume on an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job state.

    Taken from the session's checkpoint directory (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``). Only a local-mode session without one gets a
    fresh folder of its own; on a cluster the setting is required, because every
    executor must see what is written there.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
    if not found and spark.sparkContext.master.startswith("local"):
        # A local-mode session runs every task on this machine, so a local folder is
        # shared by all of them.
        found = tempfile.mkdtemp(prefix="paylens-")
        spark.sparkContext.setCheckpointDir(found)
    if not found:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir to a folder "
            "that every executor can reach")
    return found.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared directory for one run of a job."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"
