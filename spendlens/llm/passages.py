"""Removing passages that occur more than once in a corpus.

Seeds are winnowed anchors: of the short word runs inside every window of
``LENGTH`` words, the one with the smallest hash.  Equal windows have equal
anchors, so a window can recur only where its anchor does.  Around anchors that
recur, matches are extended both ways, window by window, which finds every
maximal repeat of at least ``LENGTH`` words exactly.  Anchors and windows are
counted and joined by hash; the occurrences of a common passage are never paired
with each other.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from spendlens.llm.hashing import WordHashes, run_hashes
from spendlens.llm.store import settle
from spendlens.llm.words import split_words

#: Words in a window: the shortest repeat that is removed.
LENGTH = 35
#: Words in an anchor.
ANCHOR = 12


def anchors_of(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of each window of a text given by its words' hashes.

    Returns the anchors' places, one per window, and the hashes of all runs.
    """
    runs = run_hashes(words, ANCHOR)
    inside = np.lib.stride_tricks.sliding_window_view(runs, LENGTH - ANCHOR + 1)
    return inside.argmin(axis=1) + np.arange(len(inside)), runs


@F.pandas_udf(BinaryType())
def _packed(texts: pd.Series) -> pd.Series:
    """Texts compressed for their way through shuffles and checkpoints."""
    return texts.map(lambda text: zlib.compress(text.encode("utf-8", "surrogatepass")))


def _unpacked(packed: bytes) -> str:
    return zlib.decompress(packed).decode("utf-8", "surrogatepass")


def _digest(words: list[str]) -> bytes:
    return hashlib.sha256(" ".join(words).encode("utf-8", "surrogatepass")).digest()


def remove_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word that lies in a window occurring more than once.

    Windows within one document count as well, and all are judged on the input.
    Returns id, n_words, n_removed, kept_sha256 (of the kept words, joined by
    one space) and kept_text, which is null where nothing was removed.

    A null text has no words.  Rows with equal texts are repeats of each other.
    Other columns play no part.  An empty table gives an empty result.
    """
    rows = documents.select(
        F.col(id_col).alias("doc_id"), F.xxhash64(id_col, text_col).alias("row_key"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def seed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            out = []
            for text in batch["text"]:
                words = split_words(text)
                seeds = None
                if len(words) >= LENGTH:
                    at, runs = anchors_of(hashes.of(words))
                    seeds = runs[np.unique(at)].view(np.int64)
                out.append((len(words), _digest(words), seeds))
            found = pd.DataFrame(out, columns=["n_words", "digest", "seeds"])
            yield pd.concat([batch[["doc_id", "row_key"]].reset_index(drop=True), found], axis=1)

    seeded = settle(rows.mapInPandas(seed, f"doc_id {id_type}, row_key long, n_words long, digest binary, seeds array<long>"))

    # Of equal texts one is searched; all of them are repeats from end to end.
    texts = settle(seeded.groupBy("digest").agg(F.min("row_key").alias("row_key"), F.count(F.lit(1)).alias("copies")))
    spots = seeded.select("row_key", F.explode("seeds").alias("seed"))
    recurring = settle(spots.groupBy("seed").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("seed"))
    searched = (
        spots.join(recurring, "seed")
        .groupBy("row_key")
        .agg(F.collect_set("seed").alias("seeds"))
        .join(texts.select("row_key", "copies"), "row_key")
    )

    def extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            out = []
            for packed, seeds in zip(batch["packed"], batch["seeds"]):
                words = hashes.of(split_words(_unpacked(packed)))
                at, runs = anchors_of(words)
                starts = np.flatnonzero(np.isin(runs.view(np.int64)[at], seeds))
                out.append((starts, run_hashes(words, LENGTH)[starts].view(np.int64)))
            windows = pd.DataFrame(out, columns=["starts", "windows"])
            # Texts with copies are removed whole and not needed again.
            texts = batch["packed"].where(batch["copies"] == 1, None)
            told = pd.concat([batch[["row_key", "copies"]].assign(packed=texts).reset_index(drop=True), windows], axis=1)
            yield told[windows["starts"].map(len) > 0]

    found = settle(
        searched.join(rows.select("row_key", _packed("text").alias("packed")), "row_key").mapInPandas(
            extend, "row_key long, copies long, packed binary, starts array<int>, windows array<long>"
        )
    )
    windows = found.select("row_key", "copies", F.explode(F.arrays_zip("starts", "windows")).alias("w")).select(
        "row_key", "copies", F.col("w.starts").alias("start"), F.col("w.windows").alias("window")
    )
    repeated = settle(windows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("window"))
    covered = (
        windows.where("copies = 1").join(repeated, "window").groupBy("row_key").agg(F.collect_list("start").alias("starts"))
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for packed, starts in zip(batch["packed"], batch["starts"]):
                words = split_words(_unpacked(packed))
                edges = np.zeros(len(words) + 1, int)
                np.add.at(edges, starts, 1)
                np.add.at(edges, np.asarray(starts) + LENGTH, -1)
                kept = [word for word, inside in zip(words, np.cumsum(edges)) if not inside]
                out.append((len(words) - len(kept), _digest(kept), " ".join(kept)))
            removed = pd.DataFrame(out, columns=["removed", "kept_digest", "kept_text"])
            yield pd.concat([batch[["row_key"]].reset_index(drop=True), removed], axis=1)

    results = covered.join(found.where("copies = 1").select("row_key", "packed"), "row_key").mapInPandas(
        cut, "row_key long, removed long, kept_digest binary, kept_text string"
    )
    copied = (F.col("copies") > 1) & (F.col("n_words") >= LENGTH)
    return (
        seeded.drop("seeds")
        .join(texts.select("digest", "copies"), "digest")
        .join(results, "row_key", "left")
        .select(
            "doc_id",
            "n_words",
            F.when(copied, F.col("n_words")).otherwise(F.coalesce("removed", F.lit(0))).cast("long").alias("n_removed"),
            F.lower(F.hex(F.when(copied, F.lit(_digest([]))).otherwise(F.coalesce("kept_digest", "digest")))).alias("kept_sha256"),
            F.when(copied, "").otherwise(F.col("kept_text")).alias("kept_text"),
        )
    )
