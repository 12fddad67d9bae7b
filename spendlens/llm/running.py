"""Running totals over groups of any size, without a window that holds a group.

Rows are range-partitioned on the group and the order, so one huge group
spreads over many partitions.  Totals run inside each partition and a small
table of partition totals supplies what lies before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.store import settle


def running_total(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], value: str | None, name: str
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of the same group.

    ``value`` None counts rows, so ``name`` numbers them from 0 without gaps.
    ``by`` columns must not be null.  ``order`` should tell rows apart; rows
    equal in it are equal in turn only if they are the same in every column.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    amount = F.lit(1).cast("long") if value is None else F.col(value)
    dealt = settle(
        rows.withColumn("_amount", amount)
        .repartitionByRange(n, *by, *order)
        .withColumn("_part", F.spark_partition_id())
    )
    keys = ["_part", *by]
    totals = dealt.groupBy(*keys).agg(F.sum("_amount").alias("_total"))
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_before", F.coalesce(F.sum("_total").over(before), F.lit(0)))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        dealt.withColumn("_inside", F.coalesce(F.sum("_amount").over(inside), F.lit(0)))
        .join(offsets.drop("_total"), keys)
        .withColumn(name, (F.col("_inside") + F.col("_before")).cast("long"))
        .drop("_amount", "_part", "_inside", "_before")
    )
