"""Per-account results, rule sets without rules, charge dates, and tables that several streams fill."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest

from spendlens.operators.landing import redact_columns, redaction_report
from spendlens.operators.ledger import build_ledger, build_ledger_by_rule_set
from spendlens.operators.recurring import potential_savings
from spendlens.streaming.batch_log import append_batch
from spendlens.streaming.ledger_stream import current_ledger, merge_into_ledger, read_stream_table
from tests.helpers import TEST_RULES, UNIFIED_SCHEMA, unified

BASE_RULES = replace(TEST_RULES, name="base")
PET_RULES = replace(TEST_RULES, name="pets", categories=(("Pets", ("costco",)),), allocations=(("Pets", "wants"),))


def test_accounts_without_recurring_charges_have_zero_savings(spark):
    lines = [(i, "2024-01-0%d" % i, "STARBUCKS", "4.00", None, 1) for i in range(1, 4)]
    lines += [(9, "2024-01-05", "COSTCO", "300.00", None, 2), (10, "2024-01-05", "PAYROLL", None, "10.00", 3)]
    got = potential_savings(build_ledger(unified(spark, lines), TEST_RULES), ["account_key"]).collect()
    assert {r.account_key: float(r.potential_savings) for r in got} == {1: 12.0, 2: 0.0, 3: 0.0}


def test_each_account_uses_its_rule_set(spark):
    lines = unified(spark, [(i, "2024-01-02", "COSTCO", "10.00", None, i) for i in range(1, 6)])
    chosen = [(1, "pets"), (2, None), (3, "base"), (4, "no rules of its own")]
    accounts = spark.createDataFrame(chosen, "account_key long, rule_set string")
    got = build_ledger_by_rule_set(lines, accounts, {"base": BASE_RULES, "pets": PET_RULES}).collect()
    assert {r.account_key: r.category for r in got} == {1: "Pets", **dict.fromkeys((2, 3, 4, 5), "Groceries")}


def test_sensitive_columns_go_in_any_letter_case(spark):
    lines = spark.createDataFrame([("1", "2")], "Bank_RTN string, memo string")
    assert redact_columns(lines).columns == ["memo"]
    report = redaction_report(lines.columns)
    assert report["remaining_columns"] == ["memo"] and "bank_rtn" in report["removed_columns"]


def test_streams_share_a_ledger_without_losing_rows(spark, tmp_path):
    """Two streams, each starting at batch 0; the second corrects one line of the first."""
    table = str(tmp_path / "ledger")
    waves = [[(1, "2024-01-02", "COSTCO", "10.00", None), (2, "2024-01-02", "UBER", "5.00", None)],
             [(2, "2024-01-02", "UBER", "6.00", None), (3, "2024-01-02", "SHELL", "7.00", None)]]
    for i, wave in enumerate(waves):
        landed = str(tmp_path / f"landed{i}")
        unified(spark, wave).write.parquet(landed)

        def merge(batch, batch_id):
            merge_into_ledger(build_ledger(batch, TEST_RULES), table, batch_id)

        stream = spark.readStream.schema(UNIFIED_SCHEMA).parquet(landed).writeStream.foreachBatch(merge)
        stream.option("checkpointLocation", str(tmp_path / f"checkpoint{i}")).trigger(availableNow=True).start().awaitTermination()
    got = {r.txn_seq: float(r.debit) for r in current_ledger(spark, table).collect()}
    assert got == {1: 10.0, 2: 6.0, 3: 7.0}


def test_reading_a_log_moves_no_stored_rows(spark, tmp_path):
    """Even if tables count as too large to broadcast; a batch that ran again counts once."""
    table = str(tmp_path / "log")
    for batch_id, line in ((0, 1), (0, 2), (1, 3), (2, 3)):
        append_batch(spark.range(line, line + 1), table, batch_id)
    most = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        stored = read_stream_table(spark, table)
        plan = stored._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", most)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert sorted(r.id for r in stored.collect()) == [2, 3, 3]


def test_ledger_versions_are_sorted_out_in_one_pass(spark, tmp_path):
    """Made-up lines: one comes twice in a batch, one has no number, one is corrected later."""
    table = str(tmp_path / "ledger")
    first = [(1, "2024-01-02", "COSTCO", "10.00", None)] * 2 + [(2, "2024-01-02", "UBER", "5.00", None), (None, "2024-01-02", "UBER", "5.00", None)]
    for batch_id, lines in enumerate((first, [(2, "2024-01-02", "UBER", "6.00", None)])):
        merge_into_ledger(build_ledger(unified(spark, lines), TEST_RULES), table, batch_id)
    ledger = current_ledger(spark, table)
    assert sorted((r.txn_seq, float(r.debit)) for r in ledger.collect()) == [(1, 10.0), (2, 6.0)]
    plan = ledger._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 2  # The rows, and the numbers of their batches.
