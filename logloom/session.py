"""Session settings and the shared working folder of the jobs.

Jobs that write tables, archives or streaming checkpoints put them under the
folder named by ``spark.checkpoint.dir``: on a cluster that is shared storage
that survives the loss of any executor. A local session without the setting
gets a fresh temporary folder; a cluster session without it is refused.
"""

from __future__ import annotations

import gc
import os
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job relies on: UTC times, adaptive execution with skew-join
# splitting, Arrow for the few pandas steps, and removal of checkpoint files
# once nothing refers to them any more.
RECOMMENDED_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "logloom", **conf) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Uses ``spark.checkpoint.dir`` of the session, or the checkpoint folder
    already registered with the context. Only a local session may fall back
    to a new temporary folder, which is then registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    registered = sc.getCheckpointDir()
    if registered:
        return registered
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running logloom jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="logloom-"))
    return sc.getCheckpointDir()


def job_dir(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A folder for one job's outputs under the shared root.

    With ``fresh`` the folder gets a new unique name, so runs never meet.
    """
    path = os.path.join(checkpoint_root(spark), "logloom", *parts)
    if fresh:
        path = os.path.join(path, uuid.uuid4().hex)
    return path


def drop_spent_files(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of steps whose results are saved.

    Spark deletes them once the driver has collected the frames they belong to.
    A driver with memory to spare does so rarely, and the files of all steps
    would add up on the executors' disks. Call this before a step that shuffles
    much, so that a job needs disk for its largest step only.
    """
    gc.collect()
    time.sleep(1)  # PySpark gives frames up in a thread of its own
    spark.sparkContext._jvm.System.gc()
