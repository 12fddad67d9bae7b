"""An append-only table written once per micro-batch, exactly-once on read.

``foreachBatch`` sinks are at-least-once: after a stop, Spark may run the
last micro-batch again with the same batch id.  Each write therefore goes to
the ``_batch=<id>`` partition tagged with the stream's id and a fresh,
increasing ``_attempt`` number, and readers keep, per stream and batch, only the
rows of its latest attempt.  A stream keeps its id as long as its checkpoint, so
one that starts anew, or a second one, hides nothing that was written before.
Nothing is ever deleted or overwritten, and a re-run batch is counted once.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "_batch"
ATTEMPT = "_attempt"
STREAM = "_stream"


def append_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Append one micro-batch's rows under ``table``, tagged with batch and attempt."""
    attempt = time.time_ns() // 1000
    stream = df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or ""
    (
        df.withColumn(STREAM, F.lit(stream))
        .withColumn(ATTEMPT, F.lit(attempt).cast("bigint"))
        .withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        .write.mode("append")
        .partitionBy(BATCH)
        .parquet(table)
    )


def read_batches(spark: SparkSession, table: str) -> DataFrame:
    """Rows of the latest attempt of every batch, with the number of that attempt.

    Only the batches that ran again are looked up, and these are few, so they are broadcast:
    joined by a shuffle, all rows of a batch would go to one task.
    """
    rows = spark.read.parquet(table)
    reruns = (
        rows.groupBy(F.col(STREAM).alias("_rerun_stream"), F.col(BATCH).alias("_rerun_batch"))
        .agg(F.min(ATTEMPT).alias("_first"), F.max(ATTEMPT).alias("_latest"))
        .where("_first < _latest")
    )
    outdated = (
        (F.col(STREAM) == F.col("_rerun_stream"))
        & (F.col(BATCH) == F.col("_rerun_batch"))
        & (F.col(ATTEMPT) < F.col("_latest"))
    )
    return rows.join(F.broadcast(reruns), outdated, "left_anti").drop(STREAM, BATCH)
