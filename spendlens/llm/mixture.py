"""Mixing sources to target weights.

Each document gets a random key from a hash of its content.  Documents are
range-sorted by it within their source, word counts are summed along that
order, and a source is cut exactly where its budget ends.  A source whose
budget is larger than itself is read several times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.running import running_total
from spendlens.llm.store import settle
from spendlens.llm.words import GAP, WORD, word_count

WEIGHTS = (5, 2, 1)
MOST_EPOCHS = 3


def source_targets(sizes: DataFrame, weights: Sequence[int], most_epochs: int) -> DataFrame:
    """Each source's share of all words, by weight.

    ``sizes`` has ``source`` and ``source_size``.  Sources in code-point order,
    null last, take the weights in turn.  None gets more than ``most_epochs``
    times its size; what it can't use is shared among the others by weight.
    """
    named = sizes.select("source", "source_size", F.col("source").isNull().cast("int").alias("_last"))
    ranked = running_total(named, [], ["_last", "source"], None, "_rank")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_rank") % len(weights) + 1).cast("int"))
    ranked = settle(
        ranked.withColumn("_weight", weight).withColumn("_most", F.col("source_size") * float(most_epochs))
    )
    per_weight = 0.0
    while True:
        full = F.col("_most") < F.col("_weight") * per_weight
        row = ranked.agg(
            F.sum("source_size").alias("all"),
            F.sum(F.when(full, F.col("_most"))).alias("given"),
            F.sum(F.when(~full, F.col("_weight"))).alias("open"),
        ).first()
        level = ((row["all"] or 0) - (row["given"] or 0.0)) / row["open"] if row["open"] else per_weight
        if level <= per_weight * (1 + 1e-12):
            break
        per_weight = level
    target = F.least(F.col("_most"), F.col("_weight") * per_weight)
    return ranked.select("source", "source_size", F.col("_rank").alias("source_rank"), target.alias("target"))


def plan_mixture(
    documents: DataFrame,
    weights: Sequence[int] = WEIGHTS,
    most_epochs: int = MOST_EPOCHS,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How many words of each row the mixture takes, repeats counted.

    Returns id, size (words of the text), source_size, target (of the row's
    source), taken and row_key (a hash of id, source and text).  The taken
    words of a source sum to its target, rounded; the last document of a
    source may be taken in part.

    A null text has no words.  Null is a source of its own.  Repeated rows are
    rows like others.  Other columns play no part.  An empty table gives an
    empty result.  Runs over the same rows agree.
    """
    rows = settle(
        documents.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"),
            F.xxhash64(id_col, source_col, text_col).alias("row_key"),
        )
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = settle(source_targets(sizes, weights, most_epochs)).withColumnRenamed("source", "_source")
    joined = rows.join(targets, rows["source"].eqNullSafe(targets["_source"])).drop("source", "_source")
    along = running_total(joined, ["source_rank"], ["row_key", "doc_id", "size"], "size", "before")
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    rest = budget - epochs * F.col("source_size") - F.col("before")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))
    return along.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"), "row_key")


def mix_documents(documents: DataFrame, **options) -> DataFrame:
    """The mixture itself: rows repeated or left out as :func:`plan_mixture` says.

    Keeps the columns of ``documents``.  A document taken in part keeps its
    first words.  Documents without words add nothing and go.
    """
    id_col, text_col, source_col = (
        options.get(k, d) for k, d in (("id_col", "doc_id"), ("text_col", "text"), ("source_col", "source"))
    )
    plan = (
        plan_mixture(documents, **options)
        .where("taken > 0")
        .groupBy("row_key")
        .agg(F.sum("taken").alias("_taken"), F.first("size").alias("_size"))
        .withColumnRenamed("row_key", "_row_key")
    )
    row_key = F.xxhash64(id_col, source_col, text_col)
    packed = documents.select(F.struct("*").alias("_row"), row_key.alias("_row_key"))
    text = F.col("_row")[text_col]
    full = F.floor(F.col("_taken") / F.col("_size"))
    left = F.col("_taken") % F.col("_size")
    times = F.transform(F.sequence(F.lit(1), F.ceil(F.col("_taken") / F.col("_size"))), lambda i: i > full)
    first_words = F.concat(F.lit(rf"^(?:{GAP})?+(?:{WORD}+(?:{GAP})?+){{"), left.cast("string"), F.lit("}+"))
    part = F.regexp_substr(text, first_words)
    return (
        packed.dropDuplicates(["_row_key"])
        .join(plan, "_row_key")
        .withColumn("_part", F.explode(times))
        .select(F.col("_row").withField(text_col, F.when(F.col("_part"), part).otherwise(text)).alias("_row"))
        .select("_row.*")
    )
