"""Reviewing the rules: what each keyword does, and which merchant names are worth adding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions import clean_description
from spendlens.rules import RuleSet, known_merchant_expr

#: Longest proposed merchant name, in words.
MOST_WORDS = 6


def rule_keyword_audit(ledger: DataFrame, keywords: DataFrame) -> DataFrame:
    """Per keyword: lines it matches, loses to earlier categories, and alone keeps.

    Every rule set is judged on all lines.  ``taken_earlier`` counts matched
    lines that a keyword of an earlier category of the set matches too, and
    ``needed`` those that no other keyword of the same or an earlier category
    matches.  The keywords, a small table, become one expression; lines that
    match the same keywords are counted together before anything is compared.
    """
    words = keywords.select("rule_set", "category_pos", "keyword_pos", F.lower("keyword").alias("word")).collect()
    matches = [
        F.when(
            F.col("text").contains(w["word"]),
            F.struct(
                F.lit(w["rule_set"]).alias("rule_set"),
                F.lit(w["category_pos"]).alias("category_pos"),
                F.lit(w["keyword_pos"]).alias("keyword_pos"),
            ),
        )
        for w in words
    ]
    out = keywords.select("rule_set", "category_pos", "category", "keyword_pos", "keyword")
    counts = ("matched", "taken_earlier", "needed")
    if not matches:
        return out.withColumns({name: F.lit(0).cast("bigint") for name in counts})
    hits = (
        ledger.where("description != ''")
        .select(F.lower("description").alias("text"))
        .select(F.array_compact(F.array(*matches)).alias("hits"))
        .where(F.size("hits") > 0)
        .groupBy("hits")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    one = hits.select("hits", "n", F.explode("hits").alias("hit"))
    same_set = F.filter("hits", lambda h: h["rule_set"] == F.col("hit.rule_set"))
    earlier = F.exists(same_set, lambda h: h["category_pos"] < F.col("hit.category_pos"))
    rivals = F.size(F.filter(same_set, lambda h: h["category_pos"] <= F.col("hit.category_pos")))
    counted = one.groupBy("hit.rule_set", "hit.category_pos", "hit.keyword_pos").agg(
        F.sum("n").alias("matched"),
        F.sum(F.when(earlier, F.col("n"))).alias("taken_earlier"),
        F.sum(F.when(rivals == 1, F.col("n"))).alias("needed"),
    )
    joined = out.join(counted, ["rule_set", "category_pos", "keyword_pos"], "left")
    return joined.select(*out.columns, *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in counts])


def suggest_known_merchants(ledger: DataFrame, rules: RuleSet, min_spellings: int = 3) -> DataFrame:
    """Names to add to the known-merchant list, with what each would bring together.

    Among lines without a known merchant, a cleaned text that also begins at
    least ``min_spellings`` longer ones ("corner bakery" and "corner bakery card
    1234") is a name with card digits, towns or codes after it.  Of several
    such beginnings the shortest counts.  Columns: merchant, spellings (longer
    texts), lines and total_debit, both with the plain name's own.
    """
    # The list is searched within the aggregate: as a filter, Spark would clean the text anew for each name.
    spellings = (
        ledger.select(clean_description(F.col("description")).alias("text"), "debit")
        .groupBy("text")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("debit").alias("debit"),
            F.max(known_merchant_expr(rules, F.col("text"))).alias("known"),
        )
        .where("known IS NULL AND text != ''")
        .drop("known")
    )
    words = F.split("text", " ")
    sizes = F.sequence(F.lit(1), F.least(F.size(words), F.lit(MOST_WORDS)))
    beginnings = spellings.select("*", F.explode(sizes).alias("size")).withColumn(
        "merchant", F.array_join(F.slice(words, 1, F.col("size")), " ")
    )
    names = spellings.select(F.col("text").alias("merchant"))
    shortest = (
        beginnings.join(names, "merchant")
        .groupBy("text")
        .agg(F.min_by("merchant", "size").alias("merchant"), F.first("lines").alias("lines"), F.first("debit").alias("debit"))
    )
    return (
        shortest.groupBy("merchant")
        .agg(
            F.count_if(F.col("text") != F.col("merchant")).alias("spellings"),
            F.sum("lines").alias("lines"),
            F.sum("debit").cast("decimal(28,2)").alias("total_debit"),
        )
        .where(F.col("spellings") >= min_spellings)
    )
