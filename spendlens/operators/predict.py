"""Predict a category for lines the keyword rules leave as 'Other'.

Holders label some lines by hand.  A multinomial Naive Bayes model (Spark
ML) learns from each labelled line's description (its words, pairs of
neighbouring words and parts of words), its merchant name and the size of its
amount, trained on labelled lines outside a held-out fifth
(``txn_seq % 5 == 0``), and the held-out fifth measures agreement.  Fitting
is one distributed aggregation of term counts per label; predicting is a
per-row projection with the broadcast model, whose size is fixed by the
number of hashed features and labels, not by the data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators.labels import latest_category_labels
from spendlens.workspace import stable_checkpoint

NUM_FEATURES = 1 << 16
HOLDOUT_MODULUS = 5


def _lines(ledger: DataFrame) -> DataFrame:
    """One row per txn_seq (copies of a line are identical) with its traits in ``words``."""
    spoken = F.filter(F.split(F.lower(F.coalesce("description", F.lit(""))), "[^\\p{L}]+"), lambda w: w != "")
    pairs = F.zip_with("_spoken", F.slice("_spoken", F.lit(2), F.greatest(F.size("_spoken") - 1, F.lit(0))), lambda a, b: F.concat_ws("_", a, b))
    parts = F.flatten(
        F.transform("_spoken", lambda w: F.transform(F.sequence(F.lit(1), F.greatest(F.length(w) - 3, F.lit(1))), lambda i: F.concat(F.lit("~"), F.substr(w, i, F.lit(4)))))
    )
    merchant = F.concat(F.lit("m_"), F.lower("merchant"))
    amount = F.greatest("debit", "credit").cast("double")
    band = F.concat(F.when(F.col("debit") > 0, "d_").otherwise("c_"), F.round(2 * F.log2(amount + 1)).cast("string"))
    return (
        ledger.select("txn_seq", "description", "merchant", "category", "debit", "credit")
        .distinct()
        .withColumn("_spoken", spoken)
        .withColumn("words", F.concat("_spoken", pairs, parts, F.array(F.coalesce(merchant, F.lit("m_")), band)))
        .drop("_spoken")
    )


def _pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="label_category", outputCol="label", stringOrderType="alphabetAsc"),
            HashingTF(inputCol="words", outputCol="features", numFeatures=NUM_FEATURES),
            NaiveBayes(featuresCol="features", labelCol="label", smoothing=1.0, modelType="multinomial"),
        ]
    )


def predict_categories(ledger: DataFrame, labels: DataFrame) -> dict:
    """Train on labelled lines outside the held-out fifth and predict for 'Other' lines.

    Returns ``{"predictions": (txn_seq, predicted_category) for every line
    whose rule category is 'Other', "held_out": (labelled, agreeing,
    agreement_pct) over the held-out labelled lines, "model": the fitted
    pipeline}``.
    """
    # Fitting and predicting read the prepared lines several times.
    lines = stable_checkpoint(_lines(ledger))
    latest = latest_category_labels(labels).select("txn_seq", F.col("category").alias("label_category"))
    labelled = lines.join(latest, "txn_seq", "inner")
    held = (F.col("txn_seq") % HOLDOUT_MODULUS) == 0
    model = _pipeline().fit(labelled.where(~held))
    names = model.stages[0].labels
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=names)

    scored = to_name.transform(model.transform(labelled.where(held)))
    held_out = scored.agg(
        F.count(F.lit(1)).alias("labelled"),
        F.count_if(F.col("predicted_category") == F.col("label_category")).alias("agreeing"),
    ).withColumn("agreement_pct", F.col("agreeing").cast("double") * 100.0 / F.col("labelled"))

    others = lines.where(F.col("category") == "Other").withColumn("label_category", F.lit(None).cast("string"))
    predicted = to_name.transform(model.stages[2].transform(model.stages[1].transform(others)))
    return {
        "predictions": predicted.select("txn_seq", "predicted_category"),
        "held_out": held_out,
        "model": model,
    }
