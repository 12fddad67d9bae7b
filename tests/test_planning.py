"""Forecasts, subscriptions, rule reviews and hand-set categories, against plain computations."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime
from statistics import median

from spendlens.operators.labels import apply_category_labels
from spendlens.operators.ledger import build_ledger
from spendlens.operators.rule_review import suggest_known_merchants
from spendlens.plans import catalog
from tests.conftest import data_dir
from tests.helpers import TEST_RULES, unified


def test_forecast(spark):
    root = data_dir("odd")
    spent = defaultdict(float)
    for r in catalog.spending_only(spark, root).select("account_key", "txn_ts", "debit").collect():
        spent[r.account_key, r.txn_ts.year * 12 + r.txn_ts.month - 1] += float(r.debit)
    expected = {}
    for account in {a for a, _ in spent}:
        since = min(m for a, m in spent if a == account)
        for month in range(max(since + 1, 2024 * 12 + 6), 2025 * 12 + 1):
            before = [spent.get((account, m), 0.0) for m in range(max(since, month - 12), month)]
            actual = spent.get((account, month), 0.0) if month < 2025 * 12 else None
            expected[account, date(month // 12, month % 12 + 1, 1)] = (median(before), actual, before[-1])
    rows = catalog.forecast_monthly_spending(spark, root).collect()
    assert len(rows) == len(expected)
    off = naive = 0.0
    for r in rows:
        forecast, actual, previous = expected[r.account_key, r.month]
        assert abs(r.forecast - forecast) < 0.01 and abs(float(r.previous) - previous) < 0.01
        assert (r.actual is None) == (actual is None)
        if actual is not None:
            assert abs(float(r.actual) - actual) < 0.01
            off, naive = off + abs(forecast - actual), naive + abs(previous - actual)
    assert off <= 0.95 * naive


def test_keyword_audit(spark):
    root = data_dir("odd")
    texts = [r[0].lower() for r in catalog.ledger_of(spark, root).select("description").collect() if r[0]]
    rows = catalog.rule_keyword_audit(spark, root).collect()
    assert len(rows) == catalog.read_table(spark, root, "category_keywords").count()
    for rule_set in {r.rule_set for r in rows}:
        own = [r for r in rows if r.rule_set == rule_set]
        counts = {(r.category_pos, r.keyword_pos): [0, 0, 0] for r in own}
        words = [(r.category_pos, r.keyword_pos, r.keyword.lower()) for r in own]
        for text in texts:
            hits = [(c, k) for c, k, word in words if word in text]
            for c, k in hits:
                counts[c, k][0] += 1
                counts[c, k][1] += any(other < c for other, _ in hits)
                counts[c, k][2] += sum(other <= c for other, _ in hits) == 1
        assert {(r.category_pos, r.keyword_pos): [r.matched, r.taken_earlier, r.needed] for r in own} == counts


def test_hand_set_categories(spark):
    lines = [(1, "2024-01-01", "COSTCO", "5", None), (1, "2024-01-01", "COSTCO", "5", None), (2, "2024-01-02", "UBER", "6", None)]
    when = datetime(2024, 2, 1)
    labels = [(1, 9, "Dining", when), (1, 9, "dining", datetime(2024, 3, 1)), (7, 1, "Dining", when)]
    given = spark.createDataFrame(labels, "txn_seq bigint, account_key bigint, category string, labeled_at timestamp_ntz")
    rows = apply_category_labels(build_ledger(unified(spark, lines), TEST_RULES), given, TEST_RULES)
    assert sorted((r.txn_seq, r.category, r.allocation, r.category_source) for r in rows.collect()) == [
        (1, "dining", "other", "label"), (1, "dining", "other", "label"), (2, "Transportation", "needs", "rule"),
    ]


def test_suggested_merchants(spark):
    names = ["corner bakery", "corner bakery card 1234", "corner bakery hill town", "corner bakery card 9876", "corner bank", "starbucks a"]
    lines = [(i, "2024-01-05", name, "2.00", None) for i, name in enumerate(names)]
    rows = suggest_known_merchants(build_ledger(unified(spark, lines), TEST_RULES), TEST_RULES).collect()
    assert [(r.merchant, r.spellings, r.lines, float(r.total_debit)) for r in rows] == [("corner bakery", 3, 4, 8.0)]


def test_transactions_by_account(spark):
    root = data_dir("odd")
    both = catalog.transactions_report_by_account(spark, root).collect()
    best = catalog.transactions_report(spark, root).first()
    assert best.amount_text in {r.amount_text for r in both if r["rank"] == 1}
    ranks = defaultdict(list)
    for r in both:
        ranks[r.account_key].append(r["rank"])
    assert all(sorted(found) == list(range(1, len(found) + 1)) and len(found) <= 10 for found in ranks.values())
