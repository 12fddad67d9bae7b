"""Landing checks over unified statement lines: repeats, redaction, per-file audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators.ledger import rejected_lines

# Statement columns that identify the account holder, in reporting order.
SENSITIVE_COLUMNS = ("bank_rtn", "account_number", "check_number", "account_running_balance")


def _plain(name: str) -> str:
    return name.strip().lower().replace(" ", "_")


def redact_columns(df: DataFrame, columns=SENSITIVE_COLUMNS) -> DataFrame:
    """Drop whichever sensitive columns exist; the rest is kept.

    Letter case doesn't matter, and a space equals an underscore.
    """
    secret = {_plain(c) for c in columns}
    return df.drop(*[c for c in df.columns if _plain(c) in secret])


def redaction_report(columns: list[str], sensitive=SENSITIVE_COLUMNS) -> dict:
    """Which sensitive columns a header has, lacks, and which columns remain."""
    present, secret = {_plain(c) for c in columns}, {_plain(c) for c in sensitive}
    return {
        "removed_columns": [c for c in sensitive if _plain(c) in present],
        "missing_columns": [c for c in sensitive if _plain(c) not in present],
        "remaining_columns": [c for c in columns if _plain(c) not in secret],
    }


def repeated_lines(unified: DataFrame) -> DataFrame:
    """txn_seq values that occur more than once, and whether all copies are identical.

    Exact and hash-aggregate only: whole rows are first grouped with their
    multiplicity, then grouped per line (txn_seq with its file and
    account, which all copies of a line share); a line is identical when it
    has a single distinct row.
    """
    variants = unified.groupBy(*unified.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_seq = variants.groupBy("txn_seq", "source_file", "account_key").agg(
        F.sum("_copies").alias("occurrences"), F.count(F.lit(1)).alias("_variants")
    )
    return per_seq.where(F.col("occurrences") > 1).select(
        "txn_seq", "source_file", "account_key",
        F.col("occurrences").cast("bigint").alias("occurrences"),
        (F.col("_variants") == 1).alias("identical"),
    )


def statement_file_audit(unified: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per landed statement file: lines, distinct lines, rejected, date range, totals.

    Three aggregates keyed by source_file (each pre-aggregated before its
    shuffle) are joined on that key.
    """
    lines = unified.groupBy("source_file").agg(
        F.first("account_key", ignorenulls=True).alias("account_key"),
        F.first("landed_at", ignorenulls=True).alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("txn_seq").alias("distinct_lines"),
    )
    rejected = rejected_lines(unified).groupBy("source_file").agg(F.count(F.lit(1)).alias("rejected"))
    booked = ledger.groupBy("source_file").agg(
        F.min("txn_ts").alias("first_txn_ts"),
        F.max("txn_ts").alias("last_txn_ts"),
        F.sum("debit").alias("total_debit"),
        F.sum("credit").alias("total_credit"),
    )
    zero = F.lit(0).cast("decimal(28,2)")
    return (
        lines.join(rejected, "source_file", "left")
        .join(booked, "source_file", "left")
        .select(
            "source_file", "account_key", "landed_at", "lines", "distinct_lines",
            F.coalesce(F.col("rejected"), F.lit(0)).cast("bigint").alias("rejected"),
            "first_txn_ts", "last_txn_ts",
            F.coalesce(F.col("total_debit"), zero).alias("total_debit"),
            F.coalesce(F.col("total_credit"), zero).alias("total_credit"),
        )
    )
