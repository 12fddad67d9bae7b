"""64-bit hashes of words and of runs of words, equal on every machine."""

from __future__ import annotations

import hashlib

import numpy as np

#: Odd multipliers that tell the places in a run apart.
PLACES = np.random.default_rng(2).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Words whose hashes are remembered.
REMEMBERED = 1_000_000


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of each value over the whole result."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class WordHashes(dict):
    """Hashes of words, worked out once for each."""

    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        digest = hashlib.blake2b(word.encode("utf-8", "surrogatepass"), digest_size=8).digest()
        value = self[word] = int.from_bytes(digest, "little")
        return value

    def of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` words, from the words' hashes."""
    n = len(words) - length + 1
    runs = np.zeros(n, np.uint64)
    for k in range(length):
        runs += words[k : k + n] * PLACES[k]
    return mixed(runs)
