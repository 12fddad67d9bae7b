"""Plan shape: the ledger build is narrow and stays in native Spark expressions."""

from __future__ import annotations

from spendlens.operators.filters import filter_allocation, filter_category
from spendlens.operators.ledger import build_ledger
from spendlens.plans import reports
from spendlens.plans.catalog import rules_of, top_transactions
from tests.conftest import data_dir
from tests.helpers import GOLDEN_LINES, TEST_RULES, unified


def test_ledger_build_has_no_shuffle_or_python(spark):
    plan = build_ledger(unified(spark, GOLDEN_LINES), TEST_RULES)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def planned(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_an_allocation_tests_each_keyword_as_often_as_a_category(spark):
    ledger = build_ledger(unified(spark, GOLDEN_LINES), TEST_RULES)
    plans = [planned(df) for df in (filter_category(ledger, "Dining"), filter_allocation(ledger, "wants", TEST_RULES))]
    assert plans[0].count("Contains(") == plans[1].count("Contains(") > 0


def test_merchants_are_worked_out_for_the_top_only(spark):
    root = data_dir("sf0.001")
    plan = planned(top_transactions(spark, root))
    known = rules_of(spark, root).merchants[0]
    assert known in plan.split("GlobalLimit")[0] and known not in plan.split("LocalLimit")[1]


def test_a_report_reads_its_ledger_once_for_all_sums(spark):
    """The rows feed one aggregate with grouping sets; only the ranking reads them again."""
    reads = []
    ledger = build_ledger(unified(spark, GOLDEN_LINES), TEST_RULES)
    original = reports.stable_checkpoint

    def counted(df):
        reads.append(planned(df).count("LogicalRDD"))
        return original(df)

    reports.stable_checkpoint = counted
    try:
        out = reports.spending_report(ledger, TEST_RULES)
    finally:
        reports.stable_checkpoint = original
    assert reads[1:] == [1]
    assert "Expand" not in planned(out["daily_spending"])
