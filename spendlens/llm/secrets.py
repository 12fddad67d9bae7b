"""Finding secrets in text.

Three formats are always reported: values assigned to names such as
``password``, access key ids, and long hexadecimal strings.  Other keys are
found by how they are spelt: a character Markov model of random strings and one
of ordinary identifiers score each long token, and the log-likelihood ratio per
character decides.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.words import GAP, bind

ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
KINDS = ("assign", "access", "hex")
#: Documents whose words show the models what ordinary identifiers look like.
SAMPLE_DOCUMENTS = 500
RANDOM_STRINGS = 20_000
#: What joins two words, or the repeated signs of a line, in ordinary text.
JOINTS = ("_", "-", "/", "=", "+")
#: Sample lines of each two signs, and their length.
LINES, LINE = 100, 100
DATES = 2_000
#: Mean log-likelihood ratio from which a token counts as random.
LEAST = 0.3


class Span(NamedTuple):
    start: int
    order: int
    end: int
    kind: str


def fixed_formats(text: str) -> list[Span]:
    """Spans in the fixed formats, by start and then in the order of ``KINDS``."""
    found = [Span(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [Span(m.start(), 1, m.end(), "access") for m in ACCESS.finditer(text)]
    found += [Span(m.start(), 2, m.end(), "hex") for m in HEX.finditer(text)]
    return sorted(found)


def labelled_samples(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``text, random``: random strings (1) and ordinary identifiers (0).

    The strings are digests in hexadecimal, base 64 and base 32 alphabets.
    The identifiers are words, and pairs of words joined by one of ``JOINTS`` or
    by a capital, from the ``SAMPLE_DOCUMENTS`` different texts whose hashes are
    smallest; with them go separator lines and dates.
    """
    digest = F.sha2(F.col("id").cast("string").cast("binary"), 256)
    strings = documents.sparkSession.range(RANDOM_STRINGS).select(
        F.when(F.col("id") % 3 == 0, digest)
        .when(F.col("id") % 3 == 1, F.base64(F.unhex(digest)))
        .otherwise(F.translate(F.upper(digest), "0123456789ABCDEF", "QX7KZ2MJ5VW3RTYB"))
        .alias("text"),
        F.lit(1).alias("random"),
    )
    hashed = documents.select(F.col(text_col).alias("text"), F.xxhash64(text_col).alias("hash")).where("text IS NOT NULL")
    # Only hashes are sorted; the texts stay where they are until the last hash is known.
    last = hashed.select("hash").distinct().orderBy("hash").limit(SAMPLE_DOCUMENTS).agg(F.max("hash")).first()[0]
    picked = hashed.where(F.col("hash") <= F.lit(last)).dropDuplicates(["hash"])
    words = F.filter(F.split("text", GAP), lambda w: w.rlike("^[A-Za-z]{2,}$"))
    joints = F.array(*[F.lit(j) for j in JOINTS])

    def paired(words: Column) -> Column:
        def pair(word: Column, i: Column) -> Column:
            turn, after = i % (len(JOINTS) + 1), F.get(words, i + 1)
            return F.when(turn == len(JOINTS), F.concat(word, F.initcap(after))).otherwise(F.concat(word, F.get(joints, turn), after))

        return F.concat(words, F.array_compact(F.transform(words, pair)))

    names = picked.select(F.explode(bind(words, paired)).alias("text"), F.lit(0).alias("random"))
    lines = [((a + b) * (LINE // 2), 0) for a in JOINTS for b in JOINTS] * LINES
    day = F.date_add(F.lit("2000-01-01").cast("date"), (F.col("id") * 5).cast("int"))
    dates = documents.sparkSession.range(DATES).select(
        F.when(F.col("id") % 2 == 0, F.date_format(day, "yyyy-MM-dd-")).otherwise(F.date_format(day, "yyyy/MM/dd/")).alias("text"),
        F.lit(0).alias("random"),
    )
    return strings.union(names).union(dates).union(documents.sparkSession.createDataFrame(lines, "text string, random int"))


def _codes(text: str) -> np.ndarray:
    """Characters as numbers up to 127; all others share 127."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le"), dtype="<u4"), 127)


def train_ratio(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratio (random over ordinary) of each character after each other.

    Transitions of ``samples`` (text, random) are counted in Spark; the counts
    have at most 128 x 128 entries a class, however many samples there are.
    """
    at = F.sequence(F.lit(1), F.length("text") - 1)
    steps = F.when(F.length("text") > 1, F.transform(at, lambda i: F.substr("text", i, F.lit(2))))
    counts = np.ones((2, 128, 128))
    for row in samples.select("random", F.explode(steps).alias("pair")).where(
        r"pair RLIKE '^[\\x00-\\x7F]{2}$'"
    ).groupBy("random", "pair").count().collect():
        first, second = _codes(row["pair"])
        counts[row["random"], first, second] += row["count"]
    chance = counts / counts.sum(axis=2, keepdims=True)
    return np.log(chance[1] / chance[0])


def randomness(token: str, ratio: np.ndarray) -> float:
    """Mean log-likelihood ratio per character of ``token``; well above 0 it looks random."""
    codes = _codes(token)
    return float(ratio[codes[:-1], codes[1:]].mean()) if len(codes) > 1 else 0.0


def find_secrets_in(text: str, ratio: np.ndarray, least: float) -> tuple[list[Span], list[Span]]:
    """Spans in the fixed formats, and all spans, those that only the models find included."""
    base = fixed_formats(text)
    starts = [span.start for span in base]
    # Where the spans that start so early end at the latest.
    reach = [-1, *accumulate((span.end for span in base), max)]
    found = [
        Span(m.start(), 3, m.end(), "random")
        for m in TOKEN.finditer(text)
        if reach[bisect_left(starts, m.end())] <= m.start() and randomness(m[0], ratio) >= least
    ]
    return base, sorted(base + found) if found else base


def find_secrets(
    documents: DataFrame, ratio: np.ndarray, least: float = LEAST, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Secrets in each row's whole text.

    Returns id, ``base`` and ``spans``: arrays of kind, start and end by start,
    the first in the fixed formats only, the second with tokens whose mean
    log-likelihood ratio is at least ``least``.  Positions count code points;
    ends are exclusive.

    A null text is empty.  Repeated rows give equal results.  Other columns
    play no part.  An empty table gives an empty result.
    """
    span = "array<struct<kind:string,start:long,end:long>>"
    rows = documents.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            both = [find_secrets_in(text, ratio, least) for text in batch["text"]]
            told = [[[{"kind": s.kind, "start": s.start, "end": s.end} for s in part] for part in pair] for pair in both]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "base": [t[0] for t in told], "spans": [t[1] for t in told]})

    return rows.mapInPandas(scan, f"doc_id {id_type}, base {span}, spans {span}")


def mask_secrets(documents: DataFrame, ratio: np.ndarray, least: float = LEAST, text_col: str = "text") -> DataFrame:
    """``documents`` with every secret in the text replaced by ``[SECRET]``.

    Overlapping spans become one mark.  Null texts stay null.
    """

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: text if text is None else mask(text, find_secrets_in(text, ratio, least)[1]))

    return documents.withColumn(text_col, masked(F.col(text_col)))


def mask(text: str, spans: list[Span]) -> str:
    """``text`` with ``[SECRET]`` in place of each span; ``spans`` come by start."""
    parts, at = [], 0
    for span in spans:
        if span.start >= at:
            parts += [text[at : span.start], "[SECRET]"]
        at = max(at, span.end)
    return "".join([*parts, text[at:]]) if parts else text


def learn_from(documents: DataFrame, text_col: str = "text") -> np.ndarray:
    """The models' ratio, trained on :func:`labelled_samples` of ``documents``."""
    return train_ratio(labelled_samples(documents, text_col))
