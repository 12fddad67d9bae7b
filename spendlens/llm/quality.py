"""Quality rules whose cutoffs keep the loss of good documents under control.

Some faults reject a document outright.  Further rules compare a feature of
the text with a cutoff, chosen per stratum from labelled documents: a cutoff is
eligible only if an exact binomial test shows that it rejects at most a given
share of good documents.  Cutoffs are tested from the loosest on, stopping at
the first failure, and the error level is divided among all rules and strata.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.store import beside, settle
from spendlens.llm.words import GAP, bind

#: Each feature, as an SQL expression, and the width of the steps in which its cutoff moves.
FEATURES = {
    "symbol_share": ("n_symbols / n_words", 0.02),
    "repeated_line_share": ("n_dup_lines / n_words", 0.01),
    "repeated_word_share": ("n_repeat_words / n_words", 0.01),
    "word_length": ("word_chars / n_words", 0.5),
}
STEPS = 60
#: Words in a window that shows repetition.
WINDOW = 5


def text_counts(text: Column) -> dict[str, Column]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text; 0 for null.

    All are longs.  Repeated words are those in a five-word window that the
    text holds at least twice, the first time included.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, GAP), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "n_words": bind(words, F.size).cast("long"),
        "word_chars": F.length(F.regexp_replace(text, GAP, "")).cast("long"),
        "n_symbols": (F.size(F.split(text, r"[#*$%&|<>]")) - 1).cast("long"),
        "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": bind(F.transform(words, lambda w: F.xxhash64(w)), _repeated_words).cast("long"),
    }


def _repeated_words(words: Column) -> Column:
    """Words (given as hashes) that lie in a window occurring twice or more."""
    none = F.lit(0)
    starts = F.sequence(F.lit(1), F.size(words) - (WINDOW - 1))
    windows = F.transform(starts, lambda i: F.xxhash64(*[F.element_at(words, i + k) for k in range(WINDOW)]))

    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), none).otherwise(
            bind(placed, lambda p: bind(_starts_of_repeats(p), _union_length))
        )

    return F.when(F.size(words) > WINDOW, bind(windows, covered)).otherwise(none)


def _starts_of_repeats(placed: Column) -> Column:
    """From windows sorted by hash, the sorted places of those with an equal neighbour."""

    def repeats(window: Column, at: Column) -> Column:
        before = F.try_element_at(placed, F.when(at > 0, at))["h"]
        after = F.try_element_at(placed, at + 2)["h"]
        return F.coalesce(before == window["h"], F.lit(False)) | F.coalesce(after == window["h"], F.lit(False))

    return F.array_sort(F.transform(F.filter(placed, repeats), lambda w: w["i"]))


def _union_length(starts: Column) -> Column:
    """Words that windows at the sorted ``starts`` cover together."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(
        starts,
        zero,
        lambda s, i: F.struct(
            (i + WINDOW).alias("end"), (s["n"] + i + WINDOW - F.greatest(i, s["end"])).alias("n")
        ),
        lambda s: s["n"],
    )


def base_failed() -> Column:
    """Under ten words, or over a fifth of them in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _log_binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """Natural logarithm of P(X <= k) for X ~ Binomial(n, p), term by term."""
    first = n * F.log(F.lit(1 - p))
    zero = F.struct(first.alias("term"), first.alias("total"))
    odds = F.log(F.lit(p / (1 - p)))

    def add(s: Column, i: Column) -> Column:
        term = s["term"] + F.log((n - i + 1) / i) + odds
        high = F.greatest(s["total"], term)
        total = high + F.log(F.exp(s["total"] - high) + F.exp(term - high))
        return F.struct(term.alias("term"), total.alias("total"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(steps, zero, add, lambda s: s["total"])


def fit_cutoffs(labelled: DataFrame, risk: float = 0.01, error: float = 0.05) -> DataFrame:
    """``stratum, feature, cutoff``: reject where the feature exceeds the cutoff.

    ``labelled`` has the counts of :func:`text_counts`, ``stratum`` and
    ``quality`` (1 good, 0 bad).  With probability 1 - ``error``, every cutoff
    returned rejects at most the share ``risk`` of its stratum's good
    documents.  Among eligible cutoffs the loosest that still catches the most
    bad documents is taken; a feature that catches none gives no rule.
    """
    values = F.array(*[
        F.struct(F.lit(name).alias("feature"), F.least(F.ceil(F.expr(value) / step), F.lit(STEPS)).cast("int").alias("bin"))
        for name, (value, step) in FEATURES.items()
    ])
    bins = labelled.where("n_words > 0").select("stratum", "quality", F.explode(values).alias("v"))
    counts = settle(
        bins.groupBy("stratum", "v.feature", "v.bin").agg(
            F.sum(F.expr("bigint(quality = 1)")).alias("good"), F.sum(F.expr("bigint(quality = 0)")).alias("bad")
        )
    )
    # A value in bin b exceeds the cutoffs of bins below b only.
    group = Window.partitionBy("stratum", "feature")
    above = group.orderBy(F.desc("bin"))
    tested = counts.select(
        "stratum",
        "feature",
        (F.col("bin") - 1).alias("at"),
        F.sum("good").over(above).alias("lost"),
        F.sum("bad").over(above).alias("caught"),
        F.sum("good").over(group).alias("n"),
    ).where("at >= 0")
    strata = max(1, counts.select("stratum").distinct().count())
    level = math.log(error / (len(FEATURES) * strata))
    hopeless = F.col("lost") > F.col("n") * risk
    tested = tested.withColumn(
        "ok", F.when(hopeless, False).otherwise(_log_binomial_cdf(F.col("lost"), F.col("n"), risk) <= level)
    )
    eligible = tested.withColumn("all_ok", F.min("ok").over(group.orderBy(F.desc("at")))).where("all_ok AND caught > 0")
    best = eligible.groupBy("stratum", "feature").agg(F.max(F.struct("caught", "at")).alias("best"))
    steps = F.create_map(*[F.lit(x) for name, (_, step) in FEATURES.items() for x in (name, step)])
    return best.select("stratum", "feature", (F.col("best.at") * steps[F.col("feature")]).alias("cutoff"))


def _counted(documents: DataFrame, id_col: str, text_col: str, stratum_col: str, *more: Column) -> DataFrame:
    """id, stratum, counts and base_failed of each row."""
    columns = [F.col(id_col).alias("doc_id"), F.col(stratum_col).alias("stratum"), F.col(text_col).alias("text"), *more]
    rows = documents.select(*columns)
    return rows.withColumns(text_counts(F.col("text"))).drop("text").withColumn("base_failed", base_failed())


def _cutoffs(counted: DataFrame, labels: DataFrame, id_col: str, risk: float, error: float) -> DataFrame:
    """The cutoffs of each stratum in a map, learnt from the rows that have labels."""
    marks = labels.where("quality IN (0, 1)").groupBy(F.col(id_col).alias("doc_id")).agg(F.min("quality").alias("quality"))
    found = fit_cutoffs(counted.where("NOT base_failed").join(marks, "doc_id"), risk, error)
    entries = F.map_from_entries(F.collect_list(F.struct("feature", "cutoff")))
    return beside(settle(found.groupBy(F.col("stratum").alias("_stratum")).agg(entries.alias("_cutoffs"))))


def _judged(counted: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``kept``."""
    over = F.lit(False)
    for name, (value, _) in FEATURES.items():
        over = over | F.coalesce(F.expr(value) > F.col("_cutoffs")[name], F.lit(False))
    known = counted.join(cutoffs, counted["stratum"].eqNullSafe(cutoffs["_stratum"]), "left")
    return known.withColumn("kept", ~F.col("base_failed") & ~over).drop("stratum", "_stratum", "_cutoffs")


def judge_quality(
    documents: DataFrame,
    labels: DataFrame,
    risk: float = 0.01,
    error: float = 0.05,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "lang",
) -> DataFrame:
    """Counts and verdict for each row of ``documents``.

    Returns id, the counts of :func:`text_counts`, base_failed and kept.
    ``labels`` has the id and quality; ``risk`` and ``error`` are explained at
    :func:`fit_cutoffs`.

    A null text has no words and fails.  A null stratum is a stratum of its
    own.  Repeated rows are judged alike; of several labels for an id the worst
    counts.  Other columns play no part.  Without labels only the outright
    faults reject.  An empty table gives an empty result.
    """
    counted = settle(_counted(documents, id_col, text_col, stratum_col))
    return _judged(counted, _cutoffs(counted, labels, id_col, risk, error))


def keep_good_documents(
    documents: DataFrame,
    labels: DataFrame,
    risk: float = 0.01,
    error: float = 0.05,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "lang",
) -> DataFrame:
    """The rows of ``documents`` that :func:`judge_quality` keeps, with all their columns.

    The texts are counted twice, once for the cutoffs and once for the verdict,
    so that they need not be stored or shuffled.
    """
    names = id_col, text_col, stratum_col
    cutoffs = _cutoffs(settle(_counted(documents, *names)), labels, id_col, risk, error)
    return _judged(_counted(documents, *names, F.struct("*").alias("row")), cutoffs).where("kept").select("row.*")
