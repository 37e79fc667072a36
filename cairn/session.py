"""Session settings the jobs rely on, and where to cut lineage."""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall clock, adaptive execution (coalescing,
# skew-join splitting, runtime broadcast choice) and Arrow for pandas batches.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "cairn") -> SparkSession:
    """A session for local runs and tests. Clusters supply their own."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster that setting names shared storage and is used as is; if it
    is unset there, this is an error. A local session gets a fresh local folder.
    """
    local_only = re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master)
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if current:
        spark.sparkContext.setCheckpointDir(current)
        return current
    if not local_only:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    folder = tempfile.mkdtemp(prefix="cairn-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    try:
        spark.conf.set("spark.checkpoint.dir", folder)
    except Exception:
        # Some deployments refuse to change core settings at run time; the context setting suffices.
        pass
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path below the shared checkpoint folder for a job's own outputs."""
    return os.path.join(ensure_checkpoint_dir(spark), name)
