"""Bank CSV files in mixed layouts, the stored ledger they become, and its replacement."""

from __future__ import annotations

import os
import tempfile

import pytest

from spendlens.operators.filters import filter_period
from spendlens.operators.landing import redact_columns

# Made-up bank files: columns in different orders, one with a single amount.
FILES = {
    "1/jan.csv": "txn_date,account_number,description,debit,credit\n2024-01-02,99,COSTCO,30.00,\n2024-01-03,99,CAFE,4.00,,,X\n",
    "1/feb.csv": "description,credit,debit,txn_date\nPAYROLL,2000,N/A,2024-02-01\nPAYROLL,2000,N/A,2024-02-01\n",
    "2/a b+c.csv": "txn_date,amount,description\n01/05/2024,12.50,UBER TRIP\npending,1.00,UBER TRIP\n2024-01-06\n",
}


def _folder(files):
    folder = tempfile.mkdtemp()
    for name, text in files.items():
        os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
        with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
            out.write(text)
    return folder


def test_printed_names_of_sensitive_columns_are_redacted(spark):
    table = spark.createDataFrame([("1", "2", "3")], ["Bank RTN", "ACCOUNT_NUMBER", "Memo"])
    assert redact_columns(table).columns == ["Memo"]
