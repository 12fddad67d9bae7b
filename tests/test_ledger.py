"""Ledger labelling and the spending results on a worked example."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from spendlens.operators import budget, filters, ranking, recurring, summaries
from spendlens.operators.ledger import build_ledger, rejected_lines
from spendlens.plans.reports import spending_report, transactions_report
from tests.helpers import GOLDEN_LINES, TEST_RULES, unified


def golden(spark):
    return build_ledger(unified(spark, GOLDEN_LINES), TEST_RULES)


def test_directions_and_rejects(spark):
    ledger = golden(spark)
    types = {r["txn_seq"]: r["txn_type"] for r in ledger.collect()}
    assert 16 not in types
    assert {k for k, v in types.items() if v == "Credit"} == {1, 13}
    assert {k for k, v in types.items() if v == "Other"} == {14, 15}
    rej = rejected_lines(unified(spark, GOLDEN_LINES)).collect()
    assert [(r["txn_seq"], r["reason"]) for r in rej] == [(16, "unparsable_date")]


def test_first_match_and_merchants(spark):
    rows = [
        (1, "2024-01-01", "CITY GAS COMPANY", "1", None),  # 'gas' (Transportation) comes first
        (2, "2024-01-01", "SPA TREATMENT", "1", None),  # 'atm' inside a word
        (3, "2024-01-01", "TUNEBOX FAMILY PLAN", "1", None),  # list order beats length
        (4, "2024-01-01", "T-LINK PHONE", "1", None),  # hyphenated name never matches
        (5, "2024-01-01", "", "1", None),
        (6, "2024-01-01", None, "1", None),
    ]
    got = {r["txn_seq"]: (r["category"], r["merchant"]) for r in build_ledger(unified(spark, rows), TEST_RULES).collect()}
    assert got[1] == ("Transportation", "city gas company")
    assert got[2] == ("Transfer", "spa treatment")
    assert got[3][1] == "tunebox"
    assert got[4] == ("Utilities", "t link phone")
    assert got[5] == ("Other", "Unknown")
    assert got[6] == ("Other", "Unknown")


def test_summary_numbers(spark):
    ledger = golden(spark)
    assert [r["txn_seq"] for r in filters.spending_only(ledger).orderBy("txn_seq").collect()] == list(range(2, 12))
    s = summaries.ledger_summary(ledger).collect()[0]
    assert (s["rows"], s["spending_rows"]) == (15, 10)
    assert (s["first_ts"], s["last_ts"]) == (dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 12))
    cf = summaries.cash_flow_metrics(ledger).collect()[0]
    assert cf["total_spending"] == Decimal("1000.00")
    assert cf["total_income"] == Decimal("2025.00")
    assert cf["net_cash_flow"] == Decimal("535.00")
    assert (cf["avg_spending"], cf["spending_count"]) == (100.0, 10)
    cats = [(r["category"], r["total_spending"]) for r in summaries.category_spending(ledger).collect()]
    assert cats == [("Dining", 15), ("Other", 80), ("Transportation", 220), ("Groceries", 300), ("Shopping", 385)]
    days = {str(r["day"]): r["total_spending"] for r in summaries.daily_spending(ledger).collect()}
    assert days == {"2024-01-02": 304, "2024-01-03": 5, "2024-01-05": 56, "2024-01-06": 50,
                    "2024-01-07": 50, "2024-01-08": 70, "2024-01-09": 465}
    share = {r["category"]: r["share_pct"] for r in summaries.category_share(ledger).collect()}
    assert abs(share["Shopping"] - 38.5) < 1e-9 and abs(sum(share.values()) - 100) < 1e-9


def test_budget_boundaries(spark):
    rows = {r["allocation"]: r for r in budget.budget_variance(golden(spark), TEST_RULES).collect()}
    assert rows["needs"]["status"] == "on_target" and rows["needs"]["exceeds_target"] is True
    assert abs(rows["needs"]["budget_amount"] - 500) < 1e-9
    assert rows["wants"]["status"] == "over" and abs(rows["wants"]["variance_pct"] - 20) < 1e-9
    assert rows["saving"]["status"] == "under" and rows["saving"]["spent"] == 0
    alloc = {r["allocation"]: r["spent"] for r in budget.allocation_spending(golden(spark)).collect()}
    assert alloc == {"needs": 520, "wants": 400, "other": 80}


def test_recurring(spark):
    ledger = golden(spark)
    top = recurring.top_recurring(ledger).collect()
    assert [(r["rank"], r["merchant"], r["frequency"], r["total_amount"]) for r in top] == [
        (1, "uber", 3, Decimal("150.00")), (2, "starbucks", 3, Decimal("15.00"))
    ]
    assert top[1]["sample_description"] == "STARBUCKS COFFEE #1"
    assert top[0]["top_total"] == Decimal("165.00")
    assert recurring.potential_savings(ledger).collect()[0][0] == Decimal("165.00")


def test_ranks_and_top_k(spark):
    ledger = golden(spark)
    order = [r["txn_seq"] for r in ranking.debit_rank(ledger, partitions=3).orderBy("rank").collect()]
    assert order == [10, 2, 11, 9, 6, 7, 8, 5, 4, 3]
    top5 = [r["txn_seq"] for r in ranking.top_transactions(ledger, k=5).collect()]
    assert top5 == [10, 2, 11, 9, 6]


def test_reports(spark):
    ledger = golden(spark)
    out = spending_report(ledger, TEST_RULES, "2024-01-10 00:00:00", "2024-01-12 00:00:00")
    cf = {r["measure"]: r["value"] for r in out["stacked"].where(F.col("section") == "cash_flow_metrics").collect()}
    assert cf["total_spending"] == 0 and cf["total_income"] == 25 and cf["net_cash_flow"] == -465
    assert out["stacked"].where(F.col("section") == "debit_rank").count() == 0
    rep = transactions_report(ledger, pattern="star.*#[12]").collect()
    assert [(r["rank"], r["amount_text"]) for r in rep] == [(1, "$5.00"), (2, "$4.00")]
