"""Missing statement months and stored predictions."""

from __future__ import annotations

from datetime import date, datetime

from spendlens.operators.coverage import statement_gaps


def test_missing_months(spark):
    days = [(1, (2023, 1, 31)), (1, (2023, 4, 1)), (1, (2023, 4, 1)), (2, (2023, 6, 30)), (9, (2023, 3, 1))]
    ledger = spark.createDataFrame([(a, datetime(*d)) for a, d in days], "account_key bigint, txn_ts timestamp_ntz")
    accounts = [
        (1, date(2020, 5, 5), None),
        (2, date(2023, 4, 30), date(2024, 1, 1)),
        (3, date(2023, 2, 1), date(2023, 2, 27)),  # No row at all.
        (4, date(2023, 7, 1), None),  # Opened after the ledger's last month.
        (5, date(2020, 1, 1), date(2022, 12, 31)),  # Closed before its first.
    ]
    accounts = spark.createDataFrame(accounts, "account_key bigint, opened_on date, closed_on date")
    found = {tuple(r) for r in statement_gaps(ledger, accounts).collect()}
    assert found == {
        (1, date(2023, 2, 1), date(2023, 3, 1), 2),
        (1, date(2023, 5, 1), date(2023, 6, 1), 2),
        (2, date(2023, 4, 1), date(2023, 5, 1), 2),
        (3, date(2023, 2, 1), date(2023, 2, 1), 1),
    }
    assert statement_gaps(ledger.limit(0), accounts).count() == 0
