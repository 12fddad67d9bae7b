"""Runs of repeated words against a plain search of all periods."""

import time

import numpy as np

from spendlens.llm.repetition import Run, find_repetition, find_runs


def runs_by_hand(words):
    n, found = len(words), []
    for period in range(1, n // 4 + 1):
        i = 0
        while i + period < n:
            start = i
            while i + period < n and words[i] == words[i + period]:
                i += 1
            length = i + period - start
            inside = words[start : start + length]
            smaller = any(inside[p:] == inside[:-p] for p in range(1, period))
            if length >= max(6, 4 * period) and not smaller:
                found.append(Run(start, period, length))
            i += 1
    return sorted(found)


def test_runs_equal_a_plain_search():
    """Made-up texts of few words, most with a repeated stretch."""
    r = np.random.default_rng(0)
    for _ in range(300):
        texts = []
        for _ in range(6):
            words = [str(x) for x in r.integers(0, r.integers(1, 5) + 1, r.integers(1, 60))]
            at, period = r.integers(0, len(words)), r.integers(1, 8)
            repeated = (words[at : at + period] * 50)[: r.integers(0, 50)]
            texts.append([] if r.random() < 0.1 else words[:at] + repeated + words[at:])
        assert find_runs(texts) == [runs_by_hand(words) for words in texts]


def test_long_texts_take_little_time():
    """Made-up texts of 200,000 words: one word, two at random, and many."""
    r = np.random.default_rng(1)
    for words in (["a"] * 200_000, [str(x) for x in r.integers(0, 2, 200_000)], [str(x) for x in r.zipf(1.3, 200_000)]):
        began = time.monotonic()
        find_runs([words])
        assert time.monotonic() - began < 20
