"""Stretches of text that repeat the same words over and over.

A run is a stretch in which every word equals the one a fixed number of words, its
period, before it, and which lasts for four periods and six words at least.

Each word of a run occurs four times or more in it.  So a word that is rarer than
that within its segment belongs to no run and splits the segment; in the parts other
words become rare, until nothing changes.  What survives is scanned lag by lag.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.words import split_words

#: Periods that a run lasts at least, and words.
PERIODS = 4
SHORTEST = 6
#: Splitting only saves work: after so many turns what is left is scanned as it is.
TURNS = 64
#: Characters of the texts that are worked on together.
AT_ONCE = 4_000_000


class Run(NamedTuple):
    start: int
    period: int
    length: int


def surviving_segments(words: np.ndarray, segment: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of the stretches that can hold a run.

    ``words`` are numbers that tell words apart; ``segment``, rising from 0,
    tells which text each belongs to.
    """
    found = []
    at, kinds = np.arange(len(words)), int(words.max(initial=0)) + 1
    for turn in range(TURNS + 1):
        if not len(at):
            break
        _, place, count = np.unique(segment * kinds + words[at], return_inverse=True, return_counts=True)
        often = count[place] >= PERIODS
        stable = np.bincount(segment, weights=~often) == 0
        if turn == TURNS:
            stable[:] = True
        done = stable[segment]
        first = np.flatnonzero(np.diff(segment, prepend=-1))
        last = np.append(first[1:], len(at)) - 1
        found += [(int(at[a]), int(at[b]) + 1) for a, b in zip(first, last) if done[a]]
        at, segment = at[often & ~done], segment[often & ~done]
        # A gap, or the border between two texts, starts a new segment.
        segment = np.cumsum((np.diff(at, prepend=-2) != 1) | (np.diff(segment, prepend=-1) != 0)) - 1
        long_enough = np.bincount(segment, minlength=1)[segment] >= SHORTEST if len(at) else np.zeros(0, bool)
        at = at[long_enough]
        segment = np.unique(segment[long_enough], return_inverse=True)[1]
    return sorted(found)


def _equal_for(words: np.ndarray, at: int, period: int) -> int:
    """How many words from ``at`` on equal the one ``period`` later."""
    begin, step = at, 16
    while True:
        same = words[at : at + step][: max(0, len(words) - period - at)] == words[at + period : at + period + step]
        if not same.all():
            return at + int(same.argmin()) - begin
        at += len(same)
        if len(same) < step:
            return at - begin
        step *= 2


def runs_in(words: np.ndarray) -> list[Run]:
    """All runs of a segment, by start and period.

    A run of period q holds four words that are q apart and whose places are
    multiples of q, so only these are compared for each lag.  If all
    four lie in a run of a smaller period, they show no other one.
    """
    found = []
    backwards = words[::-1]
    reach = np.zeros(len(words), np.int64)
    for period in range(1, len(words) // PERIODS + 1):
        spots = words[::period]
        same = spots[1:] == spots[:-1]
        if np.count_nonzero(same) < PERIODS - 1:
            continue
        hits = np.flatnonzero(same[:-2] & same[1:-1] & same[2:]) * period
        for hit in hits[reach[hits] <= hits + 3 * period].tolist():
            if reach[hit] > hit + 3 * period:
                continue
            right = _equal_for(words, hit, period)
            if right <= 2 * period:
                continue  # Some of the four lie outside; a run has others within.
            left = _equal_for(backwards, len(words) - hit - period, period)
            length = left + right + period
            if length >= max(SHORTEST, PERIODS * period):
                start = hit - left
                found.append(Run(start, period, length))
                reach[start : start + length] = np.maximum(reach[start : start + length], start + length)
    return sorted(found)


def find_repetition(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs in each row's whole text, and the text without their repetitions.

    Returns id, n_words, ``runs`` (start, length and period in words, by start and
    period) and ``collapsed``: the words, joined by single spaces, that no run
    holds after its first period.

    A null text is empty.  Repeated rows give equal results.  Other columns play
    no part.  An empty table gives an empty result.
    """
    rows = documents.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            together = batch["text"].str.len().cumsum() // AT_ONCE
            for _, part in batch.groupby(together):
                texts = [split_words(text) for text in part["text"]]
                found = find_runs(texts)
                yield pd.DataFrame(
                    {
                        "doc_id": part["doc_id"],
                        "n_words": [len(words) for words in texts],
                        "runs": [[{"start": r.start, "length": r.length, "period": r.period} for r in runs] for runs in found],
                        "collapsed": [" ".join(collapse(words, runs)) for words, runs in zip(texts, found)],
                    }
                )

    runs = "array<struct<start:long,length:long,period:long>>"
    return rows.mapInPandas(scan, f"doc_id {id_type}, n_words long, runs {runs}, collapsed string")


def find_runs(texts: list[list[str]]) -> list[list[Run]]:
    """The runs of each text, given by its words."""
    lengths = [len(words) for words in texts]
    codes, _ = pd.factorize(np.array([word for words in texts for word in words], dtype=object))
    owner = np.repeat(np.arange(len(texts)), lengths)
    begins = np.concatenate([[0], np.cumsum(lengths)])
    found: list[list[Run]] = [[] for _ in texts]
    for start, end in surviving_segments(codes, np.unique(owner, return_inverse=True)[1]):
        text = owner[start]
        offset = start - int(begins[text])
        found[text] += [Run(r.start + offset, r.period, r.length) for r in runs_in(codes[start:end])]
    return found


def collapse(words: list[str], runs: list[Run]) -> list[str]:
    """``words`` without those that a run holds after its first period."""
    if not runs:
        return words
    kept = np.ones(len(words), bool)
    for run in runs:
        kept[run.start + run.period : run.start + run.length] = False
    return [words[i] for i in np.flatnonzero(kept)]
