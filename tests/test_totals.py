"""Reports from totals equal those from ledger rows, and totals kept by a stream count every batch once."""

from __future__ import annotations

import pytest

from spendlens.operators import budget, recurring, summaries
from spendlens.operators.filters import filter_allocation
from spendlens.operators.ledger import build_ledger
from spendlens.operators.totals import cash_flow_of_totals, daily_totals, merge_totals
from spendlens.plans.catalog import ledger_of, rules_of
from spendlens.plans.reports import spending_report
from spendlens.streaming.ledger_stream import CASH_FLOW, DAILY_TOTALS, RECURRING_CHARGES, read_result, update_result
from tests.conftest import data_dir
from tests.helpers import GOLDEN_LINES, TEST_RULES, unified


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("by", [[], ["account_key"]])
def test_report_from_totals_equals_the_operators(spark, by):
    root = data_dir("odd")
    rules = rules_of(spark, root)
    ledger = ledger_of(spark, root).persist()
    got = spending_report(ledger, rules, allocation="needs", by=by)
    kept = ledger.where("allocation = 'needs'")
    want = {
        "budget_variance": budget.budget_variance(kept, rules, by),
        "cash_flow_metrics": summaries.cash_flow_metrics(kept, by),
        "potential_savings": recurring.potential_savings(kept, by),
        "daily_spending": summaries.daily_spending(kept, by),
        "category_spending": summaries.category_spending(kept, by),
        "category_share": summaries.category_share(kept, by),
        "top_recurring": recurring.top_recurring(kept, by),
    }
    for name, df in want.items():
        assert got[name].columns == df.columns, name
        assert rows(got[name]) == rows(df), name
    ledger.unpersist()


def test_allocation_is_found_by_its_categories(spark):
    ledger = build_ledger(unified(spark, GOLDEN_LINES), TEST_RULES)
    for allocation in ("needs", "wants", "saving", "other", "none such", "All"):
        want = ledger if allocation == "All" else ledger.where(ledger["allocation"] == allocation)
        assert rows(filter_allocation(ledger, allocation, TEST_RULES)) == rows(want)


@pytest.mark.parametrize("kept", [DAILY_TOTALS, CASH_FLOW, RECURRING_CHARGES])
def test_a_batch_that_runs_again_counts_once(spark, tmp_path, kept):
    """The first batch stops after its sums were stored; the second runs twice."""
    ledger = build_ledger(unified(spark, GOLDEN_LINES), TEST_RULES)
    place, batches = str(tmp_path / "kept"), [ledger.where("txn_seq % 2 = 0"), ledger.where("txn_seq % 2 = 1")]
    broken = kept._replace(finish=lambda sums: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        update_result(batches[0], broken, place, "s/0")
    for batch, name in ((batches[0], "s/0"), (batches[1], "s/1"), (batches[1], "s/1")):
        update_result(batch, kept, place, name)
    assert rows(read_result(spark, place)) == rows(kept.finish(kept.measure(ledger)))


def test_totals_add_up_to_the_metrics(spark):
    ledger = build_ledger(unified(spark, GOLDEN_LINES), TEST_RULES)
    totals = daily_totals(ledger)
    assert rows(cash_flow_of_totals(totals)) == rows(summaries.cash_flow_metrics(ledger))
    assert rows(merge_totals(totals.unionByName(totals.limit(0)))) == rows(totals)
    assert rows(cash_flow_of_totals(totals.limit(0))) == rows(summaries.cash_flow_metrics(ledger.limit(0)))
