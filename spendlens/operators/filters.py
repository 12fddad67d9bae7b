"""Row filters over the ledger: spending, period, category, allocation, search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.rules import OTHER_ALLOCATION, RuleSet

ALL = "All"


def is_spending(txn_type: Column | None = None, category: Column | None = None) -> Column:
    """Spending = debits that are not transfers (exact, case-sensitive)."""
    t = F.col("txn_type") if txn_type is None else txn_type
    c = F.col("category") if category is None else category
    return (t == F.lit("Debit")) & (c != F.lit("Transfer"))


def spending_only(ledger: DataFrame) -> DataFrame:
    """Keep rows with txn_type 'Debit' whose category is not 'Transfer'."""
    return ledger.where(is_spending())


def _bound(value) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def filter_period(ledger: DataFrame, start=None, end=None) -> DataFrame:
    """Keep rows with ``start <= txn_ts <= end``; a missing bound is open.

    Bounds are compared as timestamps, so a date-only end bound means
    midnight at the start of that day.  A ledger stored by ``txn_month`` is
    read only in the months between the bounds.
    """
    cond, by_month = F.lit(True), "txn_month" in ledger.columns
    if start is not None:
        cond = cond & (F.col("txn_ts") >= _bound(start))
        if by_month:
            cond = cond & (F.col("txn_month") >= F.trunc(_bound(start), "month"))
    if end is not None:
        cond = cond & (F.col("txn_ts") <= _bound(end))
        if by_month:
            cond = cond & (F.col("txn_month") <= F.trunc(_bound(end), "month"))
    return ledger if start is None and end is None else ledger.where(cond)


def _no_filter(value) -> bool:
    return value is None or value == "" or value == ALL


def filter_category(ledger: DataFrame, category=None) -> DataFrame:
    """Keep rows of exactly this category; 'All', empty or None keeps every row."""
    return ledger if _no_filter(category) else ledger.where(F.col("category") == F.lit(category))


def filter_allocation(ledger: DataFrame, allocation=None, rules: RuleSet | None = None) -> DataFrame:
    """Keep rows of exactly this allocation; 'All', empty or None keeps every row.

    With the ``rules`` that labelled the ledger, the allocation is looked up as a
    list of categories, so a ledger planned from raw lines tests each keyword once.
    """
    if _no_filter(allocation):
        return ledger
    if rules is not None:
        mapped = dict(reversed(rules.allocations))
        inside = [c for c, a in mapped.items() if a == allocation]
        outside = [c for c, a in mapped.items() if a != allocation]
        category = F.col("category")
        return ledger.where(~category.isin(outside) if allocation == OTHER_ALLOCATION else category.isin(inside))
    return ledger.where(F.col("allocation") == F.lit(allocation))


def search_descriptions(ledger: DataFrame, pattern=None) -> DataFrame:
    """Keep rows whose description matches a case-insensitive regular expression.

    Case is ignored in the Unicode sense.  A null description never matches;
    a pattern that is empty or blank means no filter, any other is used as
    given (Java regular-expression syntax).
    """
    if pattern is None or pattern.strip() == "":
        return ledger
    return ledger.where(F.col("description").rlike("(?iu)" + pattern))
