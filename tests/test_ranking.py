"""The distributed 1..N numbering equals a one-task window, also under skew."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from spendlens.operators.ranking import number_rows


def skewed(spark):
    # One account holds a third of the rows; amounts repeat heavily; some rows are exact copies.
    base = spark.range(3000).select(
        F.col("id").alias("txn_seq"),
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 40).alias("account_key"),
        (F.col("id") % 11).cast("decimal(18,2)").alias("debit"),
    )
    return base.unionByName(base.where(F.col("txn_seq") % 97 == 0))


def test_matches_brute_force(spark):
    df = skewed(spark)
    for by in ([], ["account_key"]):
        order = [*[F.col(c) for c in by], F.col("debit").desc(), F.col("txn_seq")]
        got = number_rows(df, by, order, partitions=6).select(*by, "txn_seq", "debit", "rank")
        w = Window.partitionBy(*by).orderBy(F.col("debit").desc(), "txn_seq")
        want = df.withColumn("rank", F.row_number().over(w).cast("bigint")).select(*by, "txn_seq", "debit", "rank")
        assert sorted(got.collect()) == sorted(want.collect())
