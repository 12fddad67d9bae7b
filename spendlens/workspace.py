"""Where jobs keep intermediate and stored data.

Intermediate results that must stay stable across retries (ranked tables
whose partition ids matter) are cut from their lineage with a reliable
``checkpoint()`` into the folder the session names as its checkpoint
directory, which on a cluster is shared storage.  Nothing here ever falls
back to a machine-local folder.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory; an error when none is configured."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError(
            "no checkpoint directory: set spark.checkpoint.dir to a shared folder"
        )
    return path


def stable_checkpoint(df: DataFrame) -> DataFrame:
    """Reliable, eager checkpoint (lineage cut; survives lost executors)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_id() -> str:
    """A sortable, unique name for one run of a job."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def new_run_folder(root: str, prefix: str = "run") -> str:
    """A fresh folder name under ``root`` for one job run.

    Jobs never delete earlier output: each run writes a new folder, and the
    latest run supersedes the earlier ones.
    """
    return f"{root.rstrip('/')}/{prefix}={run_id()}"
