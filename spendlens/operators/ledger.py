"""From unified statement lines to the typed, labelled ledger.

Each step is a ``DataFrame -> DataFrame`` function usable on its own (and in
``DataFrame.transform``).  :func:`build_ledger` composes them into one
narrow plan: parse, type and label every line without any shuffle, so the
ledger build scales with the number of input splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions import (
    clean_description,
    conform_amount,
    extract_merchant,
    parse_posting_date,
    strip_ws,
)
from spendlens.rules import (
    RuleSet,
    allocation_expr,
    by_rule_set,
    category_expr,
    known_merchant_expr,
)
from spendlens.sources.statements import require_columns

LEDGER_COLUMNS = (
    "txn_seq", "account_key", "source_file", "txn_ts", "description", "debit",
    "credit", "category", "allocation", "merchant", "txn_type", "memo",
)


def direction_expr(debit: Column, credit: Column) -> Column:
    """'Credit' if credit > 0, else 'Debit' if debit > 0, else 'Other'."""
    return (
        F.when(credit > 0, F.lit("Credit"))
        .when(debit > 0, F.lit("Debit"))
        .otherwise(F.lit("Other"))
    )


def merchant_expr(rules: RuleSet, description: Column, cleaned: Column) -> Column:
    """'Unknown' without a description, else the known merchant, else the extracted name."""
    empty = description.isNull() | (description == F.lit(""))
    return F.when(empty, F.lit("Unknown")).otherwise(
        F.coalesce(known_merchant_expr(rules, cleaned), extract_merchant(cleaned))
    )


def conform_amounts(df: DataFrame) -> DataFrame:
    """Add signed ``debit`` and ``credit`` decimals from ``debit_raw``/``credit_raw``."""
    return df.withColumns(
        {"debit": conform_amount(F.col("debit_raw")), "credit": conform_amount(F.col("credit_raw"))}
    )


def parse_dates(df: DataFrame, formats: Sequence[str] = ()) -> DataFrame:
    """Add ``txn_ts`` from ``date_raw`` and keep only lines whose date parses.

    ``formats`` are date patterns accepted besides the usual ones.
    """
    return df.withColumn("txn_ts", parse_posting_date(F.col("date_raw"), formats)).where(
        F.col("txn_ts").isNotNull()
    )


def classify_direction(df: DataFrame) -> DataFrame:
    """Add ``txn_type`` (Credit/Debit/Other) from conformed ``debit`` and ``credit``."""
    return df.withColumn("txn_type", direction_expr(F.col("debit"), F.col("credit")))


def categorize(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Add ``category``: the first rule category with a keyword in the description."""
    return df.withColumn("category", category_expr(rules, F.col("description")))


def allocate(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Add ``allocation`` mapped from ``category`` ('other' when unmapped)."""
    return df.withColumn("allocation", allocation_expr(rules, F.col("category")))


def clean_descriptions(df: DataFrame) -> DataFrame:
    """Add ``cleaned``: the description less bank boilerplate (null if none)."""
    return df.withColumn("cleaned", clean_description(F.col("description")))


def match_known_merchants(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Add ``known_merchant``: first listed merchant inside ``cleaned``, or null."""
    return df.withColumn("known_merchant", known_merchant_expr(rules, F.col("cleaned")))


def extract_merchants(df: DataFrame) -> DataFrame:
    """Add ``extracted``: a merchant name derived from ``cleaned``."""
    return df.withColumn("extracted", extract_merchant(F.col("cleaned")))


def normalize_merchants(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Add ``merchant``: one merchant name per line, never null."""
    staged = df.withColumn("_cleaned", clean_description(F.col("description")))
    return staged.withColumn(
        "merchant", merchant_expr(rules, F.col("description"), F.col("_cleaned"))
    ).drop("_cleaned")


def _check_unified(unified: DataFrame) -> None:
    require_columns(unified, ("date_raw", "description"))


def build_ledger(unified: DataFrame, rules: RuleSet, date_formats: Sequence[str] = ()) -> DataFrame:
    """The typed, labelled ledger from unified statement lines.

    Lines whose date does not parse are dropped (see :func:`rejected_lines`);
    every other line gives one row, repeats kept.  Columns: txn_seq,
    account_key, source_file, txn_ts, description, debit, credit, category,
    allocation, merchant, txn_type, memo.  No shuffle: every step is a
    per-row expression.
    """
    _check_unified(unified)
    d = F.col("description")
    # Lower-cased and cleaned text are projected once; every keyword and
    # merchant test reads those columns instead of recomputing them.
    staged = parse_dates(unified, date_formats).select(
        "txn_seq", "account_key", "source_file", "txn_ts", "description", "memo",
        conform_amount(F.col("debit_raw")).alias("debit"),
        conform_amount(F.col("credit_raw")).alias("credit"),
        F.lower(d).alias("_lower"),
        clean_description(d).alias("_cleaned"),
    )
    staged = staged.withColumn("category", category_expr(rules, d, F.col("_lower")))
    return staged.select(
        "txn_seq", "account_key", "source_file", "txn_ts", "description",
        "debit", "credit", "category",
        allocation_expr(rules, F.col("category")).alias("allocation"),
        merchant_expr(rules, d, F.col("_cleaned")).alias("merchant"),
        direction_expr(F.col("debit"), F.col("credit")).alias("txn_type"),
        "memo",
    )


def build_ledger_by_rule_set(
    unified: DataFrame, accounts: DataFrame, rule_sets: dict[str, RuleSet]
) -> DataFrame:
    """The ledger labelled with each account's own rule set.

    ``accounts.rule_set`` names the set; null or an account missing from
    ``accounts`` means base, and a set without rules of its own labels like
    base.  Adds a ``rule_set`` column with the set
    applied.  The accounts side is joined on its unique key.
    """
    _check_unified(unified)
    # Accounts on the base rules needn't be looked up.
    chosen = accounts.where(F.col("rule_set") != "base").select("account_key", F.col("rule_set").alias("_chosen"))
    d = F.col("description")
    rs = F.col("rule_set")
    staged = (
        parse_dates(unified)
        .join(chosen, "account_key", "left")
        .select(
            "txn_seq", "account_key", "source_file", "txn_ts", "description", "memo",
            F.coalesce(F.col("_chosen"), F.lit("base")).alias("rule_set"),
            conform_amount(F.col("debit_raw")).alias("debit"),
            conform_amount(F.col("credit_raw")).alias("credit"),
            clean_description(d).alias("_cleaned"),
            F.lower(d).alias("_lower"),
        )
    )
    label = by_rule_set(rule_sets, rs, lambda r: category_expr(r, d, F.col("_lower")))
    staged = staged.withColumn("category", label)
    return staged.select(
        "txn_seq", "account_key", "source_file", "txn_ts", "description",
        "debit", "credit", "category",
        by_rule_set(rule_sets, rs, lambda r: allocation_expr(r, F.col("category"))).alias("allocation"),
        by_rule_set(rule_sets, rs, lambda r: merchant_expr(r, d, F.col("_cleaned"))).alias("merchant"),
        direction_expr(F.col("debit"), F.col("credit")).alias("txn_type"),
        "memo", "rule_set",
    )


def rejected_lines(unified: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Lines the ledger drops because their date is missing or does not parse.

    ``reason`` is 'missing_date' for null, empty or blank text, else
    'unparsable_date'.  Repeats kept.
    """
    _check_unified(unified)
    raw = F.col("date_raw")
    return unified.where(parse_posting_date(raw, date_formats).isNull()).select(
        "txn_seq", "account_key", "source_file", "date_raw",
        F.when(raw.isNull() | (strip_ws(raw) == F.lit("")), F.lit("missing_date"))
        .otherwise(F.lit("unparsable_date"))
        .alias("reason"),
    )
