"""Landed statement tables and the unified text view of both layouts.

Banks export statements in two layouts: a debit/credit layout and a
single-signed-amount layout.  Both land as all-text lines with the bank's
header fields.  :func:`unify_statement_layouts` puts them into one text
table, choosing the amount column per layout (never per row), so that the
ledger build is one plan over both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REQUIRED_COLUMNS = ("txn_date", "description")
KEY_COLUMNS = ("txn_seq", "account_key", "source_file", "landed_at")
UNIFIED_COLUMNS = (
    "txn_seq", "account_key", "source_file", "landed_at", "date_raw",
    "description", "debit_raw", "credit_raw", "memo", "layout",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def require_columns(df: DataFrame, required=REQUIRED_COLUMNS) -> None:
    """Fail naming each required column (exact, case-sensitive) that is absent."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")


def _layout(df: DataFrame, layout: str | None = None) -> DataFrame:
    require_columns(df)
    cols = set(df.columns)
    if "debit" in cols:
        debit, kind = F.col("debit"), "debit_credit"
    elif "amount" in cols:
        debit, kind = F.col("amount"), "single_amount"
    else:
        debit, kind = F.lit(None).cast("string"), "debit_credit"
    credit = F.col("credit") if "credit" in cols else F.lit(None).cast("string")
    memo = F.col("memo") if "memo" in cols else F.lit(None).cast("string")
    return df.select(
        *[F.col(c) for c in KEY_COLUMNS],
        F.col("txn_date").alias("date_raw"),
        F.col("description"),
        debit.cast("string").alias("debit_raw"),
        credit.cast("string").alias("credit_raw"),
        memo.cast("string").alias("memo"),
        F.lit(layout or kind).alias("layout"),
    )


def unify_statement_layouts(statement_lines: DataFrame, amount_lines: DataFrame | None = None) -> DataFrame:
    """One text table over both statement layouts.

    Debit/credit lines keep their debit and credit text; single-amount lines
    put their signed amount into ``debit_raw`` with a null ``credit_raw`` and
    a null ``memo``.  Every row is kept, repeats included, and all text is
    unchanged.  Columns: txn_seq, account_key, source_file, landed_at,
    date_raw, description, debit_raw, credit_raw, memo, layout.
    """
    out = _layout(statement_lines)
    if amount_lines is not None:
        out = out.unionByName(_layout(amount_lines))
    return out


def unify_bank_files(lines: DataFrame) -> DataFrame:
    """Unified text lines of bank files in mixed layouts, as ``csv.scan_bank_files`` reads them.

    The file's header decides its layout: its amount goes into ``debit_raw``
    unless it has a debit column.
    """
    own = F.array_contains("header", "debit")
    return lines.select(
        "txn_seq",
        "account_key",
        "source_file",
        "landed_at",
        F.col("txn_date").alias("date_raw"),
        "description",
        F.when(own, F.col("debit")).otherwise(F.col("amount")).alias("debit_raw"),
        F.col("credit").alias("credit_raw"),
        "memo",
        F.when(~own & F.array_contains("header", "amount"), "single_amount").otherwise("debit_credit").alias("layout"),
    )


def read_unified(spark: SparkSession, root: str) -> DataFrame:
    """Unified statement lines of both layouts from a folder of landed tables."""
    return unify_statement_layouts(
        read_table(spark, root, "statement_lines"), read_table(spark, root, "amount_lines")
    )
