"""Where jobs keep their state: snapshots, checkpoints and written tables.

Jobs write only below the shared folder the cluster names in
``spark.checkpoint.dir``, so a lost executor never takes job state with it.
On a local master with no such setting a fresh temporary folder is used; on a
cluster a missing setting is an error, because a machine-local folder is not
shared between executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only when unset."""
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder (HDFS, S3, ...) before running jobs"
        )
    root = tempfile.mkdtemp(prefix="probewise-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; every run gets its own."""
    return f"{checkpoint_root(spark)}/probewise/{job}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
