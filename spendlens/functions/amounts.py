"""Printed amounts to signed decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.functions.text import strip_ws

AMOUNT_TYPE = "decimal(18,2)"

# An optional sign, digits and at most one decimal point with digits on at
# least one side of it.  Thousands separators, currency signs, words and
# exponent forms do not qualify.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def conform_amount(raw: Column) -> Column:
    """Signed decimal(18,2) from printed text; anything not a plain number is 0.

    Outer white space is ignored, the value is rounded to cents half away
    from zero, and its sign is kept.  Null, empty, `1,234.56`, `$12.00`,
    `N/A`, `void` and values too large for the type all give 0.
    """
    text = strip_ws(raw)
    value = F.when(text.rlike(PLAIN_NUMBER), text.try_cast(AMOUNT_TYPE))
    return F.coalesce(value, F.lit(0).cast(AMOUNT_TYPE))
