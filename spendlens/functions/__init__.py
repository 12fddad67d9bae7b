"""Column-level building blocks: whitespace, amounts, dates and description text."""

from spendlens.functions.amounts import conform_amount
from spendlens.functions.dates import parse_posting_date
from spendlens.functions.text import (
    WHITESPACE,
    clean_description,
    extract_merchant,
    strip_ws,
)

__all__ = [
    "WHITESPACE",
    "clean_description",
    "conform_amount",
    "extract_merchant",
    "parse_posting_date",
    "strip_ws",
]
