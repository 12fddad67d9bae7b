"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

Each ``.sql`` file in ``spendlens/plans/sql`` computes one query over the
landed tables registered as views under their names.  Files that start with
the ledger's common table expressions include them with a ``-- @ledger``
line.  Tests compare the Spark queries with these.
"""

from __future__ import annotations

from importlib import resources

LEDGER_MARK = "-- @ledger"


def _read(name: str) -> str:
    return resources.files("spendlens.plans").joinpath("sql", name).read_text(encoding="utf-8")


def reference_sql() -> dict[str, str]:
    """Query name -> complete DuckDB SQL text."""
    base = resources.files("spendlens.plans").joinpath("sql")
    if not base.is_dir():
        return {}
    ledger = _read("ledger_ctes.sql").strip()
    out = {}
    for entry in sorted(base.iterdir(), key=lambda p: p.name):
        if not entry.name.endswith(".sql") or entry.name == "ledger_ctes.sql":
            continue
        text = entry.read_text(encoding="utf-8")
        if text.lstrip().startswith(LEDGER_MARK):
            body = text.lstrip()[len(LEDGER_MARK):].strip()
            if body[:4].upper() == "WITH":
                text = f"{ledger},\n{body[4:].lstrip()}"
            else:
                text = f"{ledger}\n{body}"
        out[entry.name[:-4]] = text
    return out
