"""Column functions: description text, amounts and dates."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendlens.functions import clean_description, conform_amount, extract_merchant, parse_posting_date

TEXT_CASES = [
    # description, cleaned, extracted
    ("PURCHASE AT CORNER_CAFE 4.50", " corner cafe ", "corner cafe"),
    ("PURCHASE ON 01/05/2024 LUNA PIZZA", " luna pizza", "luna pizza"),
    ("POS|ELM PHARMACY|8", "pos|elm pharmacy|8", "elm pharmacy"),
    ("WEB\\AB\\FERN BOOKS", "web\\ab\\fern books", "fern books"),
    ("POS CORNER DELI", "pos corner deli", "pos corner deli"),
    ("*FERN BOOKS *", "*fern books *", "fern books"),
    ("WWW.PAPERSHOP.COM", "www papershop com", "www papershop com"),
    ("PAYMENT TO VERIZON", "", "Other"),
    ("\tSpotify   USA ", "spotify usa", "spotify usa"),
    ("NETFLIX.COM 15.49", "netflix com ", "netflix com"),
    ("ab", "ab", "Other"),
    ("", None, None),
    (None, None, None),
]


def test_clean_and_extract(spark):
    df = spark.createDataFrame([(d,) for d, _, _ in TEXT_CASES], "d string")
    got = df.select(
        clean_description(F.col("d")).alias("c"), extract_merchant(clean_description(F.col("d"))).alias("e")
    ).collect()
    for (d, cleaned, extracted), row in zip(TEXT_CASES, got):
        assert (row["c"], row["e"]) == (cleaned, extracted), d


AMOUNTS = [
    ("12.34", Decimal("12.34")), (" 12.345 ", Decimal("12.35")), ("-1.005", Decimal("-1.01")),
    ("1,234.56", Decimal("0")), ("$12.00", Decimal("0")), ("N/A", Decimal("0")),
    ("void", Decimal("0")), (None, Decimal("0")), ("", Decimal("0")), ("12.", Decimal("12")),
    (".5", Decimal("0.5")), ("+5", Decimal("5")), (" 7\t", Decimal("7")), ("1.2.3", Decimal("0")),
]


def test_conform_amount(spark):
    df = spark.createDataFrame([(a,) for a, _ in AMOUNTS], "a string")
    got = [r[0] for r in df.select(conform_amount(F.col("a"))).collect()]
    assert got == [v for _, v in AMOUNTS]


DATES = [
    ("2024-01-02", dt.datetime(2024, 1, 2)),
    ("2024-01-02 10:11:12", dt.datetime(2024, 1, 2, 10, 11, 12)),
    ("2024-01-02T10:11:12", dt.datetime(2024, 1, 2, 10, 11, 12)),
    ("1/2/2024", dt.datetime(2024, 1, 2)),
    ("01/02/2024", dt.datetime(2024, 1, 2)),
    ("  2024-03-04 ", dt.datetime(2024, 3, 4)),
    ("pending", None), ("", None), (None, None), ("2024-13-01", None), ("2024-02-30", None),
    ("13/01/2024", None), ("2024-1-2", None),
]


@pytest.mark.parametrize("raw,expected", DATES)
def test_parse_posting_date(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "d string")
    assert df.select(parse_posting_date(F.col("d"))).collect()[0][0] == expected
