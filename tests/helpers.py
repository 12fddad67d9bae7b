"""Small inputs built by the tests."""

from __future__ import annotations

from spendlens.rules import RuleSet

UNIFIED_SCHEMA = (
    "txn_seq bigint, account_key bigint, source_file string, landed_at timestamp_ntz, "
    "date_raw string, description string, debit_raw string, credit_raw string, memo string, "
    "layout string"
)

# A made-up rule set: ordered categories with keywords, allocations, budget
# lines and a known-merchant list.
TEST_RULES = RuleSet(
    name="test",
    categories=(
        ("Groceries", ("costco", "walmart")),
        ("Dining", ("starbucks", "cafe")),
        ("Transportation", ("uber", "shell", "gas")),
        ("Utilities", ("gas company", "phone")),
        ("Shopping", ("amazon", "target")),
        ("Transfer", ("venmo", "transfer", "atm")),
    ),
    allocations=(
        ("Dining", "wants"),
        ("Groceries", "needs"),
        ("Shopping", "wants"),
        ("Transfer", "saving"),
        ("Transportation", "needs"),
        ("Utilities", "needs"),
    ),
    budget=((1, "needs", 50.0), (2, "wants", 20.0), (3, "saving", 30.0)),
    merchants=(
        "starbucks", "uber", "costco", "amazon", "netflix", "shell", "chase", "target",
        "walmart", "venmo", "tunebox", "tunebox family", "t-link",
    ),
)


def unified(spark, rows):
    """Unified lines from (txn_seq, date_raw, description, debit_raw, credit_raw[, account_key])."""
    import datetime as dt

    out = []
    for r in rows:
        seq, date_raw, desc, debit, credit = r[:5]
        account = r[5] if len(r) > 5 else 1
        out.append(
            (seq, account, f"file_{account}.csv", dt.datetime(2024, 2, 1), date_raw, desc, debit, credit,
             None, "debit_credit")
        )
    return spark.createDataFrame(out, UNIFIED_SCHEMA)


# The worked example: a month of one holder's lines (made up for the test).
GOLDEN_LINES = [
    (1, "2024-01-01", "CHASE PAYROLL", None, "2000.00"),
    (2, "2024-01-02", "COSTCO WHSE", "300.00", None),
    (3, "2024-01-02", "STARBUCKS COFFEE #1", "4.00", None),
    (4, "2024-01-03", "STARBUCKS COFFEE #2", "5.00", None),
    (5, "2024-01-05", "Starbucks Coffee #3", "6.00", None),
    (6, "2024-01-05", "UBER TRIP", "50.00", None),
    (7, "2024-01-06", "UBER TRIP", "50.00", None),
    (8, "2024-01-07", "UBER TRIP", "50.00", None),
    (9, "2024-01-08", "SHELL FUEL", "70.00", None),
    (10, "2024-01-09", "AMAZON PRIME", "385.00", None),
    (11, "2024-01-09", None, "80.00", None),
    (12, "2024-01-10", "VENMO TRANSFER", "500.00", None),
    (13, "2024-01-11", "TARGET REFUND", "10.00", "25.00"),
    (14, "2024-01-12", "WALMART ADJ", "-20.00", None),
    (15, "2024-01-12", "NETFLIX", "$1,200.00", None),
    (16, "pending", "NETFLIX", "15.00", None),
]
