"""Effective rule-set sections, computed with Spark over the rule tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.rules import BASE, SECTION_TABLES, SECTIONS, RuleTables


def resolve_rule_sets(tables: RuleTables, accounts: DataFrame | None = None) -> DataFrame:
    """One row per rule set and section: the set whose rows apply, and how many.

    Rule sets are every name in the rule tables or ``accounts.rule_set``,
    plus 'base'.  A section a set defines replaces base's whole; an absent
    one keeps base's.  For known merchants a name repeated in the list
    counts once.
    """
    spark = tables.category_keywords.sparkSession
    names = None
    for s in SECTIONS:
        part = tables.section(s).select("rule_set")
        names = part if names is None else names.unionByName(part)
    if accounts is not None:
        names = names.unionByName(accounts.select("rule_set"))
    names = names.unionByName(spark.createDataFrame([(BASE,)], "rule_set string"))
    names = names.where(F.col("rule_set").isNotNull()).distinct()

    out = None
    for s in SECTIONS:
        table = tables.section(s)
        if s == "known_merchants":
            counts = table.groupBy("rule_set").agg(F.count_distinct("merchant").alias("entries"))
        else:
            counts = table.groupBy("rule_set").agg(F.count(F.lit(1)).alias("entries"))
        own = counts.withColumnRenamed("rule_set", "source_rule_set")
        base_entries = counts.where(F.col("rule_set") == BASE).select(F.max("entries")).scalar()
        sec = (
            names.join(own, names["rule_set"] == own["source_rule_set"], "left")
            .withColumn("_base_entries", base_entries)
            .select(
                "rule_set",
                F.lit(s).alias("section"),
                F.coalesce(F.col("source_rule_set"), F.lit(BASE)).alias("source_rule_set"),
                F.coalesce(F.col("entries"), F.col("_base_entries"), F.lit(0)).cast("bigint").alias("entries"),
            )
        )
        out = sec if out is None else out.unionByName(sec)
    return out


__all__ = ["resolve_rule_sets", "SECTION_TABLES"]
