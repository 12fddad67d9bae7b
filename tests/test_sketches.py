"""Approximate summaries, label prediction and cadence, checked against exact answers."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from spendlens.operators import approx
from spendlens.operators.filters import spending_only
from spendlens.operators.predict import predict_categories
from spendlens.plans import catalog
from spendlens.sources.statements import read_table
from tests.conftest import data_dir


def test_quantiles_within_rank_error(spark):
    ledger = catalog.ledger_of(spark, data_dir("sf0.01"))
    debits = defaultdict(list)
    for r in spending_only(ledger).select("category", "debit").collect():
        debits[r["category"]].append(float(r["debit"]))
    for r in approx.approx_debit_quantiles(ledger).collect():
        values = debits[r["category"]]
        n = len(values)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert sum(x < v for x in values) <= q * n + 0.01 * n
            assert sum(x <= v for x in values) >= q * n - 0.01 * n


def test_distinct_and_frequent_merchants(spark):
    ledger = catalog.ledger_of(spark, data_dir("sf0.01"))
    spend = spending_only(ledger).select("account_key", "merchant").collect()
    exact = defaultdict(set)
    for r in spend:
        exact[r["account_key"]].add(r["merchant"])
    for r in approx.approx_distinct_merchants(ledger).collect():
        true = len(exact[r["account_key"]])
        assert abs(r["merchants_est"] - true) <= max(1, round(0.15 * true))
    counts = Counter(r["merchant"] for r in spend)
    n = len(spend)
    got = {r["merchant"]: r["count_est"] for r in approx.approx_frequent_merchants(ledger).collect()}
    assert {m for m, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[m] >= 0.005 * n and abs(c - counts[m]) <= 0.005 * n for m, c in got.items())


def test_prediction_meets_held_out_bar(spark):
    root = data_dir("sf0.01")
    ledger = catalog.ledger_of(spark, root)
    out = predict_categories(ledger, read_table(spark, root, "category_labels"))
    assert out["held_out"].collect()[0]["agreement_pct"] >= 80.0
    others = ledger.where(F.col("category") == "Other").select("txn_seq").distinct().count()
    assert out["predictions"].count() == others
