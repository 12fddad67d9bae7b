"""Report jobs: the period spending report and the top-transactions table.

The spending report filters the ledger once and checkpoints what it keeps.  One
pass over that, with grouping sets, gives daily totals and merchant profiles; all
results but the ranking, which lists rows, are worked out from these.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators.budget import budget_variance, budget_vs_actual
from spendlens.operators.filters import (
    filter_allocation,
    filter_category,
    filter_period,
    is_spending,
    search_descriptions,
)
from spendlens.operators.ranking import debit_rank, top_transactions
from spendlens.operators.recurring import savings_of, top_of, with_average
from spendlens.operators.summaries import SUM_TYPE, category_share, category_spending, daily_spending
from spendlens.operators.totals import COUNTS, SUMS, as_spending_rows, cash_flow_of_totals, total_measures
from spendlens.rules import RuleSet
from spendlens.workspace import stable_checkpoint

REPORT_COLUMNS = ("section", "item", "measure", "value")
_NUMERIC = ("int", "bigint", "double", "float", "smallint", "tinyint")


def _numeric_columns(df: DataFrame, skip: Sequence[str]) -> list[str]:
    return [
        name for name, dtype in df.dtypes
        if name not in skip and (dtype in _NUMERIC or dtype.startswith("decimal"))
    ]


def stack_result(df: DataFrame, section: str, item, by: Sequence[str] = ()) -> DataFrame:
    """One row per numeric cell: (by..., section, item, measure, value as double)."""
    measures = _numeric_columns(df, by)
    item_col = F.lit("") if item is None else item
    prepared = df.select(
        *by,
        F.lit(section).alias("section"),
        item_col.cast("string").alias("item"),
        *[F.col(m).cast("double").alias(m) for m in measures],
    )
    return prepared.unpivot([*by, "section", "item"], measures, "measure", "value")


def filter_ledger(
    ledger: DataFrame, start=None, end=None, category=None, allocation=None, rules: RuleSet | None = None
) -> DataFrame:
    """The report's filtered ledger: period, then category, then allocation."""
    out = filter_period(ledger, start, end)
    out = filter_category(out, category)
    return filter_allocation(out, allocation, rules)


def report_totals(filtered: DataFrame, by: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Daily totals per category, and merchant profiles, from one pass over the rows.

    Both are stored: they have a row per day and category, and per merchant.
    """
    spend = is_spending()
    merchants = [m.alias(name) for m, name in (
        (F.count_if(spend), "frequency"),
        (F.sum(F.when(spend, F.col("debit"))), "total_amount"),
        (F.min(F.when(spend & F.col("description").isNotNull(), F.struct("txn_seq", "description")))["description"], "sample_description"),
    )]
    days, names = ["day", "category", "allocation"], ["merchant"]
    sets = [[*by, *days], [*by, *names]]
    rows = filtered.withColumn("day", F.to_date("txn_ts"))
    both = rows.groupingSets([[F.col(c) for c in s] for s in sets], *[F.col(c) for c in [*by, *days, *names]])
    stored = stable_checkpoint(both.agg(F.grouping("merchant").alias("_daily"), *total_measures(), *merchants))
    profile = stored.where("_daily = 0 AND frequency > 0")
    return stored.where("_daily = 1").select(*by, *days, *COUNTS, *SUMS), with_average(profile, by)


def _plain_sums(df: DataFrame) -> DataFrame:
    """Sums of sums in the type of plain sums."""
    wide = [name for name, kind in df.dtypes if kind == "decimal(38,2)"]
    return df.withColumns({name: F.col(name).cast(SUM_TYPE) for name in wide}) if wide else df


def spending_report(
    ledger: DataFrame,
    rules: RuleSet,
    start=None,
    end=None,
    category=None,
    allocation=None,
    by: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """The eight spending results over one filtered ledger, plus their stacked form.

    Returns a dict with keys budget_variance, cash_flow_metrics,
    potential_savings, daily_spending, category_spending, budget_vs_actual,
    category_share, top_recurring, debit_rank and ``stacked`` (section,
    item, measure, value, with ``by`` keys first).  Income and every
    percentage use the filtered ledger.
    """
    filtered = stable_checkpoint(filter_ledger(ledger, start, end, category, allocation, rules))
    totals, profile = report_totals(filtered, by)
    spending = as_spending_rows(totals)
    results = {
        "budget_variance": budget_variance(spending, rules, by),
        "cash_flow_metrics": cash_flow_of_totals(totals, by),
        "potential_savings": savings_of(profile, totals, by),
        "daily_spending": daily_spending(spending, by),
        "category_spending": category_spending(spending, by),
        "budget_vs_actual": budget_vs_actual(spending, rules, by).drop("total_spending"),
        "category_share": category_share(spending, by),
        "top_recurring": top_of(profile, by),
        "debit_rank": debit_rank(filtered, by),
    }
    results = {name: _plain_sums(df) for name, df in results.items()}
    items = {
        "budget_variance": F.col("allocation"),
        "cash_flow_metrics": None,
        "potential_savings": None,
        "daily_spending": F.date_format("day", "yyyy-MM-dd"),
        "category_spending": F.col("category"),
        "budget_vs_actual": F.col("allocation"),
        "category_share": F.col("category"),
        "top_recurring": F.col("rank"),
        "debit_rank": F.col("rank"),
    }
    stacked = None
    for name, df in results.items():
        part = stack_result(df, name, items[name], by)
        stacked = part if stacked is None else stacked.unionByName(part)
    results["stacked"] = stacked
    return results


def transactions_report(
    ledger: DataFrame,
    start=None,
    end=None,
    category=None,
    allocation=None,
    pattern=None,
    k: int = 10,
    by: Sequence[str] = (),
) -> DataFrame:
    """Top-k spending transactions (per group) after the filters, formatted for display.

    Columns: the ``by`` keys, rank, date_text (yyyy-MM-dd), description, merchant,
    category, allocation, amount_text ('$1,234.50'), txn_type.
    """
    rows = search_descriptions(filter_ledger(ledger, start, end, category, allocation), pattern)
    top = top_transactions(rows, k, by).select(
        *by,
        "rank",
        F.date_format("txn_ts", "yyyy-MM-dd").alias("date_text"),
        "description",
        "merchant",
        "category",
        "allocation",
        F.concat(F.lit("$"), F.format_number("debit", 2)).alias("amount_text"),
        "txn_type",
    )
    return top if by else top.orderBy("rank")
