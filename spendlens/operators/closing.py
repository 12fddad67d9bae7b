"""Monthly spending as published at month close, and what changed afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators import ledger as led
from spendlens.operators.filters import spending_only
from spendlens.rules import RuleSet

#: Days of the next month after which a month is closed: statements of the first nine days still count.
DAYS_OPEN = 9


def closes_on(month: str = "month"):
    """The moment at which a month, given by its first day, closes."""
    return F.date_add(F.add_months(month, 1), DAYS_OPEN).cast("timestamp_ntz")


def spending_at_close(unified: DataFrame, rules: RuleSet) -> DataFrame:
    """Each account's spending per month: as known when the month closed, and as known now.

    Columns: account_key, month (its first day), published (from lines that
    had landed before the month closed), current (from all lines), late_rows
    and last_landed.  Lines without a landing time count as late.  The lines
    are read once and reduced to account-months before the only shuffle.
    """
    lines = led.classify_direction(led.conform_amounts(led.parse_dates(unified)))
    spent = spending_only(led.categorize(lines, rules)).select(
        "account_key", F.trunc("txn_ts", "month").alias("month"), "debit", "landed_at"
    )
    on_time = F.coalesce(F.col("landed_at") < closes_on(), F.lit(False))
    return spent.groupBy("account_key", "month").agg(
        F.sum(F.when(on_time, F.col("debit")).otherwise(0)).cast("decimal(28,2)").alias("published"),
        F.sum("debit").cast("decimal(28,2)").alias("current"),
        F.count_if(~on_time).alias("late_rows"),
        F.max("landed_at").alias("last_landed"),
    )


def newly_closed(figures: DataFrame, published: DataFrame | None) -> DataFrame:
    """``account_key, month, published`` of the closed months that ``published`` lacks.

    A month is closed once any line has landed at or after its closing time.
    """
    now = figures.agg(F.max("last_landed").alias("now"))
    closed = figures.join(F.broadcast(now), closes_on() <= F.col("now")).select("account_key", "month", "published")
    return closed if published is None else closed.join(published, _same_month(closed, published), "left_anti")


def with_published(figures: DataFrame, published: DataFrame) -> DataFrame:
    """``figures`` with the stored published amounts in place of those worked out anew."""
    stored = published.withColumnRenamed("published", "stored")
    both = figures.join(stored, _same_month(figures, stored), "left")
    columns = [F.coalesce("stored", "published").alias(c) if c == "published" else figures[c] for c in figures.columns]
    return both.select(*columns)


def _same_month(one: DataFrame, other: DataFrame):
    return one["account_key"].eqNullSafe(other["account_key"]) & (one["month"] == other["month"])
