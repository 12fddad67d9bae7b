"""Budget allocation spending, target versus actual, and variance.

The per-allocation aggregate is tiny (allocations x groups), and the budget
lines come from the rule set as literals, expanded per group without a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.operators.filters import spending_only
from spendlens.rules import RuleSet

DEFAULT_TOLERANCE = 2


def allocation_spending(ledger: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Spending per allocation ('other' included) with the group's total spending."""
    alloc = spending_only(ledger).groupBy(*by, "allocation").agg(F.sum("debit").alias("spent"))
    total = F.sum("spent").over(Window.partitionBy(*[F.col(c) for c in by]))
    return alloc.withColumn("total_spending", total.cast("decimal(28,2)"))


def budget_vs_actual(
    ledger: DataFrame, rules: RuleSet, by: Sequence[str] = (), spark: SparkSession | None = None
) -> DataFrame:
    """One row per budget line (per group with spending), in rule order.

    ``actual_pct`` = 100 x spent / total spending, where the total includes
    allocations without a budget line, so shares may add up to less than
    100.  Groups without spending have no rows.
    """
    spark = spark or ledger.sparkSession
    alloc = allocation_spending(ledger, by)
    totals = alloc.select(*by, "total_spending").distinct()
    # Budget lines are rule literals: each group's total is expanded to them.
    lines_literal = F.array(
        *[
            F.struct(
                F.lit(pos).cast("int").alias("position"),
                F.lit(name).alias("allocation"),
                F.lit(pct).cast("double").alias("target_pct"),
            )
            for pos, name, pct in rules.budget
        ]
    )
    lines = totals.select(*by, "total_spending", F.inline(lines_literal))
    joined = lines.join(
        alloc.select(*by, "allocation", "spent"), [*by, "allocation"], "left"
    )
    spent = F.coalesce(F.col("spent"), F.lit(0).cast("decimal(28,2)"))
    out = joined.select(
        *by,
        "position",
        "allocation",
        "target_pct",
        spent.alias("spent"),
        (spent.cast("double") * 100.0 / F.col("total_spending").cast("double")).alias("actual_pct"),
        "total_spending",
    )
    return out


def budget_variance(
    ledger: DataFrame,
    rules: RuleSet,
    by: Sequence[str] = (),
    tolerance: float = DEFAULT_TOLERANCE,
    spark: SparkSession | None = None,
) -> DataFrame:
    """Per budget line: spent, budget amount, variance, status and progress.

    ``status`` is 'on_target' when |actual - target| <= tolerance points,
    decided exactly as |100 x spent - target x total| <= tolerance x total,
    else 'over' when above target, else 'under'.  ``exceeds_target`` has no
    tolerance and may be true while on target.
    """
    bva = budget_vs_actual(ledger, rules, by, spark)
    # Exact decimal arithmetic; each product stays within precision 38.
    spent100 = F.col("spent") * F.lit(100).cast("decimal(3,0)")
    total = F.col("total_spending")
    target_total = F.col("target_pct").cast("decimal(9,6)") * total
    gap = F.abs(spent100 - target_total)
    on_target = gap <= F.lit(tolerance).cast("decimal(9,6)") * total
    over = spent100 > target_total
    return bva.select(
        *by,
        "position",
        "allocation",
        "spent",
        (F.col("target_pct") / 100.0 * F.col("total_spending").cast("double")).alias("budget_amount"),
        "target_pct",
        "actual_pct",
        (F.col("actual_pct") - F.col("target_pct")).alias("variance_pct"),
        F.when(on_target, F.lit("on_target"))
        .when(over, F.lit("over"))
        .otherwise(F.lit("under"))
        .alias("status"),
        F.least(F.greatest(F.col("actual_pct"), F.lit(0.0)), F.lit(100.0)).alias("progress_pct"),
        over.alias("exceeds_target"),
    )
