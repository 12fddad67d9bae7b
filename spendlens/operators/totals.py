"""Daily totals of the ledger, and reports that read them in place of its rows.

One row per account, day and category answers every question about whole days:
periods, accounts, categories and allocations are chosen among the totals and their
sums added up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.operators.filters import is_spending
from spendlens.operators.summaries import SUM_TYPE

KEYS = ("account_key", "day", "category", "allocation")
SUMS = ("spending", "income", "outflow")
COUNTS = ("ledger_rows", "spending_rows")


def total_measures() -> list[Column]:
    """The aggregates of a total, over ledger rows."""
    zero = F.lit(0).cast(SUM_TYPE)

    def total(amount: Column) -> Column:
        return F.coalesce(F.sum(amount), zero).cast(SUM_TYPE)

    return [
        F.count(F.lit(1)).alias("ledger_rows"),
        F.count_if(is_spending()).alias("spending_rows"),
        total(F.when(is_spending(), F.col("debit"))).alias("spending"),
        total(F.when(F.col("txn_type") == "Credit", F.col("credit"))).alias("income"),
        total(F.col("debit")).alias("outflow"),
    ]


def daily_totals(ledger: DataFrame) -> DataFrame:
    """Rows, spending, income and outflow per account, day and category.

    ``outflow`` sums the debits of all rows, negative ones included; income less
    outflow is the net cash flow.
    """
    days = ledger.withColumn("day", F.to_date("txn_ts"))
    return days.groupBy(*KEYS).agg(*total_measures())


def merge_totals(parts: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """One row per key from totals that were taken apart from each other."""
    return parts.groupBy(*keys).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in COUNTS], *[F.sum(c).cast(SUM_TYPE).alias(c) for c in SUMS]
    )


def as_spending_rows(totals: DataFrame) -> DataFrame:
    """The totals as ledger rows, one for the spending of each.

    Every operator that only adds up spending per day, category or allocation gives
    the same answer for them as for the ledger.
    """
    return totals.where("spending_rows > 0").withColumns(
        {"txn_ts": F.col("day").cast("timestamp_ntz"), "debit": F.col("spending"), "txn_type": F.lit("Debit")}
    )


def cash_flow_of_totals(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The headline numbers of ``cash_flow_metrics``, from totals."""
    zero = F.lit(0).cast(SUM_TYPE)
    sums = totals.groupBy(*by).agg(
        *[F.coalesce(F.sum(c), zero).cast(SUM_TYPE).alias(c) for c in SUMS],
        F.coalesce(F.sum("spending_rows"), F.lit(0)).cast("bigint").alias("spending_count"),
    )
    return sums.select(
        *by,
        F.col("spending").alias("total_spending"),
        F.col("income").alias("total_income"),
        (F.col("income") - F.col("outflow")).alias("net_cash_flow"),
        F.coalesce(F.try_divide(F.col("spending").cast("double"), F.col("spending_count")), F.lit(0.0)).alias("avg_spending"),
        "spending_count",
    )
