"""The corpus operators applied to whole tables with production parameters.

Most functions take ``(spark, root)``, where ``root`` holds the tables as
``<name>.parquet``; the last take a table of documents.  All return a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import manifest, mixture, nearest, neardup, packing, passages, pii, quality, repetition, secrets, sharding, urls, vectors

SHARDS = 24
URL_RULES = (
    urls.Rule("block", "net", "/"),
    urls.Rule("allow", "example.net", "/en/"),
    urls.Rule("block", "example.com", "/de/"),
    urls.Rule("allow", "org", "/fr/"),
)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""

    def told(span: Column) -> Column:
        return F.concat_ws(":", span["kind"], span["start"].cast("string"), span["end"].cast("string"))

    return F.array_join(F.transform(spans, told), ",")


def _digest(spans: Column) -> Column:
    """SHA-256 of the joined spans, in lower-case hexadecimal."""
    return F.sha2(_joined(spans).cast("binary"), 256)


def secrets_found(spark: SparkSession, root: str) -> DataFrame:
    """Counts, digest and positions of secrets in every document."""
    documents = table(spark, root, "documents")
    found = secrets.find_secrets(documents, secrets.learn_from(documents))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(k) for k in secrets.KINDS],
        _digest(F.col("base")).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether to keep it."""
    return quality.judge_quality(table(spark, root, "documents"), table(spark, root, "labels"))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every document's class of near-duplicates, and the one of each class to keep."""
    return neardup.group_near_duplicates(table(spark, root, "documents")).drop("row_key")


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's links (cosine 0.98 or more, equal label) and its group."""
    return vectors.link_vectors(table(spark, root, "embeddings"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by the longest rule that fits, else by its aliases."""
    return urls.judge_urls(table(spark, root, "pages"), URL_RULES)


def mixture_plan(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mixture with source weights 5, 2, 1 takes."""
    return mixture.plan_mixture(table(spark, root, "documents")).drop("row_key")


def repeats_removed(spark: SparkSession, root: str) -> DataFrame:
    """Words that every document loses when passages of 35 words and more may occur only once."""
    return passages.remove_repeats(table(spark, root, "documents")).drop("kept_text")


def packed_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's pieces in sequences of at most 2048 tokens.

    ``tokenizer`` is the vocabulary file; by default the one for lower-case
    words in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(table(spark, root, "documents"), path)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts, digest and positions of personal data in every document."""
    found = pii.find_personal_data(table(spark, root, "documents"))
    counts = [f"n_{k}" for k in pii.KINDS]
    return found.select(
        "doc_id", *counts, _digest(F.col("base")).alias("base_sha256"), _joined(F.col("spans")).alias("spans")
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard of 24, its slot there, and its shard if there were 25."""
    return sharding.shard_documents(table(spark, root, "documents"), SHARDS)


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest neighbours, among all embeddings, of each whose id is divisible by 50."""
    embeddings = table(spark, root, "embeddings")
    return nearest.find_nearest(embeddings, embeddings["vec_id"] % 50 == 0)


def repetition_summary(documents: DataFrame) -> DataFrame:
    """Every document's longest run of repeated words, and digests of all runs and of what is left without them.

    The longest run is the first by start, then period, of those of greatest
    length.  ``exponent_milli`` is its length in thousandths of its period.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]))
    found = repetition.find_repetition(documents).withColumn("longest", longest)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        (-F.col("longest.less")).alias("length"),
        "longest.period",
        F.expr("-1000 * longest.less DIV longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def manifest_check(documents: DataFrame) -> DataFrame:
    """Every document's place in the manifest, and whether the text received for it is the one listed.

    ``documents`` has the columns of the table and ``received_text``.
    """
    listed = manifest.build_manifest(documents, received={"text": "received_text"})
    folded = listed.withColumn("folded_root", manifest.folded_root(F.col("received_leaf"), F.col("path")))
    return folded.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        manifest.path_digest(F.col("path")).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
