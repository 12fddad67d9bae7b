"""Reading landed statement tables and statement CSV files."""

from spendlens.sources.statements import read_table, unify_statement_layouts

__all__ = ["read_table", "unify_statement_layouts"]
