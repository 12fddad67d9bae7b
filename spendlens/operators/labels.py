"""Hand-set category labels: latest label, agreement with rules, and prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.rules import RuleSet, allocation_expr


def latest_category_labels(labels: DataFrame) -> DataFrame:
    """Per txn_seq, the label with the largest labeled_at (ties: greatest category).

    ``relabels`` is the number of its label rows minus one.  One aggregate
    with partial aggregation: ``max`` over (labeled_at, category, account).
    """
    latest = F.max(F.struct("labeled_at", "category", "account_key"))
    agg = labels.groupBy("txn_seq").agg(latest.alias("_l"), F.count(F.lit(1)).alias("_n"))
    return agg.select(
        "txn_seq",
        F.col("_l.account_key").alias("account_key"),
        F.col("_l.category").alias("category"),
        F.col("_l.labeled_at").alias("labeled_at"),
        (F.col("_n") - 1).cast("bigint").alias("relabels"),
    )


def apply_category_labels(ledger: DataFrame, labels: DataFrame, rules: RuleSet) -> DataFrame:
    """The ledger with the categories holders set by hand in place of the rules'.

    The latest label of a line holds for all its copies, and its allocation
    follows the category.  Adds ``category_source``: 'label' or 'rule'.
    """
    latest = latest_category_labels(labels).select("txn_seq", F.col("category").alias("_label"))
    corrected = ledger.join(latest, "txn_seq", "left").withColumns(
        {
            "category": F.coalesce("_label", "category"),
            "category_source": F.when(F.col("_label").isNotNull(), "label").otherwise("rule"),
        }
    )
    allocated = corrected.withColumn("allocation", allocation_expr(rules, F.col("category")))
    return allocated.select(*ledger.columns, "category_source")


def rule_agreement_with_labels(ledger: DataFrame, labels: DataFrame) -> DataFrame:
    """Per label category: labelled lines in the ledger, how many the rules agree with.

    Each labelled txn_seq counts once; the ledger is reduced to one rule
    category per txn_seq (copies of a line are identical) before the join.
    """
    latest = latest_category_labels(labels).select("txn_seq", F.col("category").alias("label_category"))
    ruled = ledger.join(latest, "txn_seq", "left_semi").groupBy("txn_seq").agg(F.first("category").alias("category"))
    joined = latest.join(ruled, "txn_seq", "inner")
    agg = joined.groupBy("label_category").agg(
        F.count(F.lit(1)).alias("labelled"),
        F.count_if(F.col("category") == F.col("label_category")).alias("agreeing"),
    )
    return agg.withColumn(
        "agreement_pct", F.col("agreeing").cast("double") * 100.0 / F.col("labelled")
    )
