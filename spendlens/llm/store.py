"""Cutting lineage into storage that every executor shares."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use the folder that ``spark.checkpoint.dir`` names.

    A session without one gets a temporary folder if it runs in a single
    process; on a cluster that is an error, since executors share no
    temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir():
        return
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not context.master.startswith("local[") and context.master != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="corpus-checkpoints-")
    context.setCheckpointDir(path)


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    The result reads back the same rows in the same partitions however often
    tasks are retried, and it survives lost executors.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


#: Rows of a narrow table that is still sent whole to every executor.
FEW_ROWS = 50_000


def beside(side: DataFrame) -> DataFrame:
    """``side``, a settled narrow table, to be broadcast in a join if it has few rows.

    The other side then stays where it is.  A larger table joins by a shuffle.
    """
    return F.broadcast(side) if side.count() <= FEW_ROWS else side


def shuffled(side: DataFrame) -> DataFrame:
    """``side``, to be joined by a shuffle however few rows it has.

    Spark collects a table on the driver to broadcast it.  A job of many joins
    would keep all of these there at once.
    """
    return side.hint("merge")
