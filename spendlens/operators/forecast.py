"""What each account will spend next month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.operators.filters import spending_only

#: Months that a forecast looks back on.
MEMORY = 12


def forecast_monthly_spending(ledger: DataFrame, first: date, coming: date) -> DataFrame:
    """Forecasts for the months ``first`` to ``coming``, the month still to come.

    A forecast is the median of the account's spending in up to ``MEMORY``
    months before, counted from its first spending; months without any are 0.
    The median keeps single large purchases from raising what is expected.
    Only rows dated before a month count for its forecast, so those of past
    months show how far it can be trusted.  Columns: account_key, month,
    forecast, actual (null for ``coming``) and previous, the month before's.
    """
    monthly = (
        spending_only(ledger)
        .groupBy("account_key", F.trunc("txn_ts", "month").alias("month"))
        .agg(F.sum("debit").cast("decimal(28,2)").alias("spent"))
        .where(F.col("month") < F.lit(coming))
    )
    spans = monthly.groupBy("account_key").agg(F.min("month").alias("since"))
    calendar = spans.select(
        "account_key", "since", F.explode(F.expr(f"sequence(since, date'{coming}', interval 1 month)")).alias("month")
    )
    spent = F.coalesce("spent", F.lit(0).cast("decimal(28,2)"))
    known = calendar.join(monthly, ["account_key", "month"], "left").withColumn("spent", spent)
    months = Window.partitionBy("account_key").orderBy("month")
    before = F.array_sort(F.collect_list(F.col("spent").cast("double")).over(months.rowsBetween(-MEMORY, -1)))
    low = F.get("before", F.floor((F.size("before") - 1) / 2).cast("int"))
    high = F.get("before", F.floor(F.size("before") / 2).cast("int"))
    return (
        known.select(
            "account_key",
            "month",
            "since",
            before.alias("before"),
            F.when(F.col("month") < F.lit(coming), F.col("spent")).alias("actual"),
            F.lag("spent").over(months).alias("previous"),
        )
        .where((F.col("month") > F.col("since")) & (F.col("month") >= F.lit(first)))
        .select("account_key", "month", ((low + high) / 2).alias("forecast"), "actual", "previous")
    )
