"""Headline numbers, daily and category spending over the ledger.

Every function takes ``by``: optional grouping keys such as
``["account_key"]`` or ``["account_key", "month"]``.  An empty ``by`` gives
the answer over the whole ledger.  All are hash aggregates with partial
(map-side) aggregation, so a hot account or category never sends its rows
through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.operators.filters import is_spending, spending_only

SUM_TYPE = "decimal(28,2)"


def _keys(by: Sequence[str]) -> list:
    return [F.col(c) for c in by]


def ledger_summary(ledger: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows, spending rows, first and last txn_ts (one row when ``by`` is empty)."""
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_spending()).alias("spending_rows"),
        F.min("txn_ts").alias("first_ts"),
        F.max("txn_ts").alias("last_ts"),
    ]
    return ledger.groupBy(*_keys(by)).agg(*aggs)


def spending_categories(ledger: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct categories with spending, ordered by category (code-point order)."""
    out = spending_only(ledger).select(*by, "category").distinct()
    return out.orderBy(*by, "category") if not by else out


def daily_spending(ledger: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Spending per calendar day of txn_ts; days without spending are absent."""
    out = (
        spending_only(ledger)
        .groupBy(*_keys(by), F.to_date("txn_ts").alias("day"))
        .agg(F.sum("debit").alias("total_spending"))
    )
    return out if by else out.orderBy("day")


def category_spending(ledger: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Spending per category, ascending by amount then category."""
    out = spending_only(ledger).groupBy(*_keys(by), "category").agg(
        F.sum("debit").alias("total_spending")
    )
    return out if by else out.orderBy("total_spending", "category")


def category_share(ledger: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each category's spending and its percentage of the group's spending.

    The denominator is a window over the (small) per-category aggregate, not
    over ledger rows.
    """
    cats = spending_only(ledger).groupBy(*_keys(by), "category").agg(
        F.sum("debit").alias("total_spending")
    )
    total = F.sum("total_spending").over(Window.partitionBy(*_keys(by)))
    out = cats.withColumn(
        "share_pct",
        F.try_divide(F.col("total_spending").cast("double") * 100.0, total.cast("double")),
    )
    return out if by else out.orderBy("total_spending", "category")


def cash_flow_metrics(ledger: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Total spending, total income, net cash flow, average spending, spending count.

    Income sums credit over 'Credit' rows (transfers and refunds included);
    net cash flow is income minus debit summed over every row, so it is not
    income minus spending.  Empty sums are 0.
    """
    spend = is_spending()
    zero = F.lit(0).cast(SUM_TYPE)
    out = ledger.groupBy(*_keys(by)).agg(
        F.coalesce(F.sum(F.when(spend, F.col("debit"))), zero).alias("total_spending"),
        F.coalesce(F.sum(F.when(F.col("txn_type") == "Credit", F.col("credit"))), zero).alias(
            "total_income"
        ),
        F.coalesce(F.sum("debit"), zero).alias("_all_debit"),
        F.count_if(spend).alias("spending_count"),
    )
    return out.select(
        *by,
        "total_spending",
        "total_income",
        (F.col("total_income") - F.col("_all_debit")).alias("net_cash_flow"),
        F.coalesce(
            F.try_divide(F.col("total_spending").cast("double"), F.col("spending_count")),
            F.lit(0.0),
        ).alias("avg_spending"),
        "spending_count",
    )
