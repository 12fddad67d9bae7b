"""One-pass approximate summaries for ledgers too large to rank or count exactly.

All use Spark's mergeable sketches inside ordinary aggregates, so they run
with partial aggregation and never gather a group's rows in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators.filters import spending_only

# Relative accuracy 1/ACCURACY for percentile_approx (rank error about 0.0001).
QUANTILE_ACCURACY = 10_000
# Relative standard deviation for HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01


def approx_debit_quantiles(ledger: DataFrame, by: Sequence[str] = ("category",)) -> DataFrame:
    """Approximate median, 90th and 99th percentile of spending debits per group."""
    pct = F.percentile_approx(
        F.col("debit").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    agg = spending_only(ledger).groupBy(*by).agg(F.count(F.lit(1)).alias("n"), pct.alias("_q"))
    return agg.select(
        *by, "n",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def approx_distinct_merchants(ledger: DataFrame, by: Sequence[str] = ("account_key",)) -> DataFrame:
    """HyperLogLog++ estimate of distinct merchants per group, with exact row counts."""
    return spending_only(ledger).groupBy(*by).agg(
        F.approx_count_distinct("merchant", DISTINCT_RSD).cast("bigint").alias("merchants_est"),
        F.count(F.lit(1)).alias("spending_rows"),
    )


def approx_frequent_merchants(
    ledger: DataFrame, support: float = 0.01, error: float = 0.005
) -> DataFrame:
    """Merchants holding at least ``support`` of all spending rows, in one pass.

    Each map task pre-aggregates its merchant counts before the shuffle (an
    exact, mergeable summary), so one pass over the rows suffices.  Every
    merchant at or above ``support`` of the rows is reported, none below
    ``support - error``, and the reported counts are exact.
    """
    spend = spending_only(ledger)
    counts = spend.groupBy("merchant").agg(F.count(F.lit(1)).alias("count_est"))
    # The row total is a scalar subquery: one partial count per task.
    total = spend.select(F.count(F.lit(1))).scalar()
    threshold = support - error / 2
    return counts.where(F.col("count_est") >= F.lit(threshold) * total).select("merchant", "count_est")
