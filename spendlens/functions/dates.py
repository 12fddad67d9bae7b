"""Printed posting dates to timestamps without time zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.functions.text import strip_ws

# ISO date with an optional time (space or 'T' between), then US month/day/year
# with one- or two-digit month and day.  Tried in this order.
ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2}):([0-9]{2}))?$"
US_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
# Further patterns with English month names: 31-Jan-2024 and January 31, 2024.
NAMED_MONTHS = ("d-MMM-yyyy", "MMMM d, yyyy")


def parse_posting_date(raw: Column, formats: Sequence[str] = ()) -> Column:
    """timestamp_ntz of a printed posting date, or null when it does not parse.

    Accepts `yyyy-MM-dd`, `yyyy-MM-dd HH:mm:ss`, `yyyy-MM-ddTHH:mm:ss` and
    `M/d/yyyy` (one- or two-digit month and day) after removing outer white
    space.  Impossible dates such as month 13 or February 30 give null.
    The shape is checked with a pattern first; the calendar check is a
    ``try_cast`` (ISO) or ``try_to_date`` (US), both free of time zones.
    ``formats`` are Spark date patterns tried on what has neither shape; letter
    case doesn't matter to them.
    """
    t = strip_ws(raw)
    known = F.when(t.rlike(ISO_DATE), t.try_cast("timestamp_ntz")).when(
        t.rlike(US_DATE), F.try_to_date(t, "M/d/yyyy").cast("timestamp_ntz")
    )
    if not formats:
        return known
    return known.otherwise(F.coalesce(*[F.try_to_date(t, f) for f in formats]).cast("timestamp_ntz"))
