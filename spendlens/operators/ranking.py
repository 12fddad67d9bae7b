"""Ranked spending rows: top-k and a complete 1..N numbering.

Top-k uses Spark's partial top-k: ``orderBy().limit(k)`` becomes
TakeOrderedAndProject, and a per-group ``row_number() <= k`` becomes a
WindowGroupLimit that trims each map task's rows before the shuffle.

Numbering *every* row (:func:`debit_rank`) cannot use an unpartitioned
window, which would send all rows to one task.  Instead rows are range
partitioned on the full sort key (group keys, debit descending, txn_seq),
sorted within each partition and tagged with their partition and position
there.  That tagged table is checkpointed so its partition ids are stable,
and a rank is the position within the partition plus the number of rows of
the same group in earlier partitions.  The offsets come from a per-partition
summary whose size is bounded by partitions x groups touching them; Spark's
adaptive execution broadcasts it when it is small and shuffles it otherwise.
A hot group (one account holding a third of all rows) is split across many
range partitions by its debit and txn_seq, so no task sees more than its
share.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.operators.filters import spending_only
from spendlens.workspace import stable_checkpoint

TOP_K = 10


def _order(by: Sequence[str]) -> list:
    return [*[F.col(c).asc() for c in by], F.col("debit").desc(), F.col("txn_seq").asc()]


def top_transactions(ledger: DataFrame, k: int = TOP_K, by: Sequence[str] = ()) -> DataFrame:
    """The ``k`` largest spending rows (per group), earlier txn_seq winning ties.

    Adds ``rank`` 1..k; repeated rows are separate rows.
    """
    spend = spending_only(ledger)
    if not by:
        top = spend.orderBy(F.col("debit").desc(), F.col("txn_seq").asc()).limit(k)
        w = Window.orderBy(F.col("debit").desc(), F.col("txn_seq").asc())
        return top.withColumn("rank", F.row_number().over(w).cast("bigint")).orderBy("rank")
    w = Window.partitionBy(*by).orderBy(F.col("debit").desc(), F.col("txn_seq").asc())
    return spend.withColumn("rank", F.row_number().over(w).cast("bigint")).where(F.col("rank") <= k)


def number_rows(
    df: DataFrame, by: Sequence[str], order: list, partitions: int | None = None
) -> DataFrame:
    """Add ``rank`` 1..N per group of ``by`` in ``order`` without a one-task window.

    ``order`` must start with the ``by`` keys so that each group occupies a
    contiguous run of range partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    tagged = stable_checkpoint(tagged)
    keys = [*by, "_part"]
    per_part = tagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    earlier = Window.partitionBy(*[F.col(c) for c in by]).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_part.select(
        *keys, "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    ranked = tagged.join(offsets, keys, "inner")
    rank = (F.col("_pos") - F.col("_first") + F.col("_before") + 1).cast("bigint")
    return ranked.withColumn("rank", rank).drop("_part", "_pos", "_first", "_before")


def debit_rank(ledger: DataFrame, by: Sequence[str] = (), partitions: int | None = None) -> DataFrame:
    """Number every spending row 1..N (per group) by debit descending, then txn_seq.

    Ranks have no gaps or ties; identical repeated rows take consecutive
    ranks.  Columns: ``by`` keys, rank, txn_seq, description, debit.
    """
    spend = spending_only(ledger).select(*by, "txn_seq", "description", "debit")
    ranked = number_rows(spend, by, _order(by), partitions)
    return ranked.select(*by, "rank", "txn_seq", "description", "debit")
