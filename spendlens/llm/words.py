"""Words of a text: runs of characters other than ASCII white space."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: One word, for Java and Python regular expressions alike.
WORD = r"[^\x20\x09-\x0D]+"
#: ASCII white space between words.
GAP = r"[\x20\x09-\x0D]+"

#: The words of a text, in a list.
split_words = re.compile(WORD).findall


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row.

    Inside a higher-order function a plain reference may be computed again
    for each element.
    """
    return F.element_at(F.transform(F.array(value), use), 1)
