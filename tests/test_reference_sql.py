"""Every query that has reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from spendlens.plans import catalog
from spendlens.plans.oracle import reference_sql
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

SQL = reference_sql()
# Results whose row order is part of the answer.
ORDERED = {
    "category_spending", "category_share", "daily_spending", "spending_categories",
    "budget_vs_actual", "budget_variance", "recurring_charges", "top_recurring",
    "top_transactions", "transactions_report",
}


def query_function(name):
    return getattr(catalog, f"{name}_query", None) or getattr(catalog, name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, folder):
    root = data_dir(folder)
    df = query_function(name)(spark, root)
    got = df.collect()
    con = duck(root)
    res = con.execute(SQL[name])
    cols = [d[0] for d in res.description]
    expected = res.fetchall()
    assert_same_rows([tuple(r) for r in got], df.columns, expected, cols, ordered=name in ORDERED)
