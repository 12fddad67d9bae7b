"""Merchant profiles and small recurring charges ("death by a thousand cuts").

A merchant profile is one hash aggregate per merchant (and optional group
keys) with partial aggregation before the shuffle, so a merchant that holds
a large share of all rows ('Unknown', 'Other', a popular subscription) costs
one pre-aggregated row per map task, not its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.operators.filters import spending_only

MIN_COUNT = 3
MAX_AVG = 50
TOP_K = 10


def sample_first(value: str, order: str = "txn_seq"):
    """Aggregate: ``value`` of the row with the smallest ``order`` where it is not null."""
    return F.min(F.when(F.col(value).isNotNull(), F.struct(F.col(order), F.col(value))))[value]


def merchant_profile(ledger: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per merchant over spending rows: frequency, average, total and a sample description.

    The sample is the description of the smallest txn_seq among the
    merchant's rows with a description; null when all are null.
    """
    return with_average(spending_only(ledger).groupBy(*by, "merchant").agg(*profile_measures()), by)


def recurring_filter(profile: DataFrame, min_count: int = MIN_COUNT, max_avg=MAX_AVG) -> DataFrame:
    """Keep profiles charged at least ``min_count`` times averaging at most ``max_avg``.

    Both bounds are inclusive and decided exactly: total <= max_avg x count.
    """
    limit = F.lit(max_avg).cast("decimal(20,2)") * F.col("frequency").cast("decimal(20,0)")
    return profile.where((F.col("frequency") >= min_count) & (F.col("total_amount") <= limit))


def profile_measures() -> list[Column]:
    """The aggregates of a merchant profile, over spending rows."""
    return [
        F.count(F.lit(1)).alias("frequency"),
        F.sum("debit").alias("total_amount"),
        sample_first("description").alias("sample_description"),
    ]


def with_average(measured: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """A merchant profile from its aggregates."""
    average = (F.col("total_amount").cast("double") / F.col("frequency")).alias("avg_amount")
    return measured.select(*by, "merchant", "frequency", average, "total_amount", "sample_description")


def recurring_charges(
    ledger: DataFrame, by: Sequence[str] = (), min_count: int = MIN_COUNT, max_avg=MAX_AVG
) -> DataFrame:
    """Small recurring charges, by total descending then merchant."""
    out = recurring_filter(merchant_profile(ledger, by), min_count, max_avg)
    return out if by else out.orderBy(F.desc("total_amount"), "merchant")


def potential_savings(
    ledger: DataFrame, by: Sequence[str] = (), min_count: int = MIN_COUNT, max_avg=MAX_AVG
) -> DataFrame:
    """Sum of the totals of all small recurring charges (0 when none).

    With ``by``, every group of the ledger has a row.
    """
    return savings_of(merchant_profile(ledger, by), ledger, by, min_count, max_avg)


def savings_of(
    profile: DataFrame, groups: DataFrame, by: Sequence[str] = (), min_count: int = MIN_COUNT, max_avg=MAX_AVG
) -> DataFrame:
    """As :func:`potential_savings`, from merchant profiles and rows that name every group."""
    rec = recurring_filter(profile, min_count, max_avg)
    zero = F.lit(0).cast("decimal(28,2)")
    if by:
        rows = groups.select(*by, zero.alias("total_amount")).unionByName(rec.select(*by, "total_amount"))
        return rows.groupBy(*by).agg(F.sum("total_amount").cast("decimal(28,2)").alias("potential_savings"))
    return rec.agg(F.coalesce(F.sum("total_amount"), zero).cast("decimal(28,2)").alias("potential_savings"))


def top_recurring(
    ledger: DataFrame,
    by: Sequence[str] = (),
    k: int = TOP_K,
    min_count: int = MIN_COUNT,
    max_avg=MAX_AVG,
) -> DataFrame:
    """The ``k`` costliest small recurring charges, ranked, with their combined total.

    ``top_total`` sums the kept rows only (so it can be below potential
    savings).  The recurring list is already aggregated per merchant, so the
    ranking window runs over merchants, not ledger rows.
    """
    return top_of(merchant_profile(ledger, by), by, k, min_count, max_avg)


def top_of(profile: DataFrame, by: Sequence[str] = (), k: int = TOP_K, min_count: int = MIN_COUNT, max_avg=MAX_AVG) -> DataFrame:
    """As :func:`top_recurring`, from merchant profiles."""
    rec = recurring_filter(profile, min_count, max_avg)
    if not by:
        # Top-k per map task, then a merge of at most k rows per task.
        rec = rec.orderBy(F.desc("total_amount"), "merchant").limit(k)
    order = Window.partitionBy(*[F.col(c) for c in by]).orderBy(F.desc("total_amount"), "merchant")
    ranked = rec.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= k)
    top_total = F.sum("total_amount").over(Window.partitionBy(*[F.col(c) for c in by]))
    out = ranked.select(
        *by, "rank", "merchant", "frequency", "avg_amount", "total_amount", "sample_description",
        top_total.cast("decimal(28,2)").alias("top_total"),
    )
    return out if by else out.orderBy("rank")
