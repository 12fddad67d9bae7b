"""Which months of an account's statements are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.workspace import stable_checkpoint


def statement_gaps(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """The longest runs of months in which an open account has no ledger row.

    An account should have statements for every month in which it was open and
    which lies within the ledger's time.  Columns: account_key, first_month,
    last_month (their first days) and months, the length of the run.  An account
    without any row gives one run; an empty ledger gives no rows at all.

    The ledger is read once, down to its account-months; an account never has
    more of these than the ledger has months.
    """
    seen = stable_checkpoint(ledger.select("account_key", F.trunc("txn_ts", "month").alias("month")).distinct())
    first, last = seen.agg(F.min("month"), F.max("month")).first()
    due = accounts.select(
        "account_key",
        F.greatest(F.trunc("opened_on", "month"), F.lit(first).cast("date")).alias("since"),
        F.least(F.trunc("closed_on", "month"), F.lit(last).cast("date")).alias("until"),
    ).where((F.col("since") <= F.col("until")) & F.lit(first is not None))
    # A gap lies between two neighbouring months; the months around the whole time close the outer gaps.
    around = due.select("account_key", F.explode(F.array(F.add_months("since", -1), F.add_months("until", 1))).alias("month"))
    present = seen.join(due, "account_key").where("month BETWEEN since AND until").select("account_key", "month")
    before = F.lag("month").over(Window.partitionBy("account_key").orderBy("month"))
    gaps = around.union(present).select(
        "account_key", F.add_months(before, 1).alias("first_month"), F.add_months("month", -1).alias("last_month")
    )
    length = F.months_between("last_month", "first_month").cast("bigint") + 1
    return gaps.where("first_month <= last_month").withColumn("months", length)
