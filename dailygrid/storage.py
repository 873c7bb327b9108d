"""Where a job keeps its checkpoints, intermediate tables and published output.

On a cluster this is the shared folder named by ``spark.checkpoint.dir``; the
library only reads that setting.  A local session without it (a laptop or a
test) gets a fresh folder of its own, created once per session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Session setting that remembers the folder made for a local session without a checkpoint folder.
LOCAL_ROOT_SETTING = "dailygrid.local.workRoot"


def work_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, making one only for local sessions without it."""
    configured = spark.conf.get(CHECKPOINT_SETTING, None) or spark.sparkContext.getConf().get(
        CHECKPOINT_SETTING, None
    )
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder shared by all executors before running jobs"
        )
    local = spark.conf.get(LOCAL_ROOT_SETTING, None)
    if not local:
        local = tempfile.mkdtemp(prefix="dailygrid-")
        spark.conf.set(LOCAL_ROOT_SETTING, local)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{local}/checkpoints")
    return local


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the work root for one run of one job."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
