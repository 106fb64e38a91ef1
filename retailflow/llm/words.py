"""Word and shingle hashes of whole texts, vectorised, for use inside Spark tasks."""

from __future__ import annotations

import numpy as np
import xxhash

_REMEMBERED = 400_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """The 64-bit hash of each word; remembers a bounded number of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over the whole value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def windows(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of `size` consecutive words, in order."""
    n = len(word_hashes) - size + 1
    total = word_hashes[:n].copy()
    for i in range(1, size):
        total = total * _STEP + word_hashes[i:i + n]
    return mixed(total)


def shingle_set(text: str | None, hashes: WordHashes, size: int = 5) -> np.ndarray:
    """Sorted distinct shingle hashes of a text.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased.  A text with fewer than `size` words has one shingle, the whole
    sequence; a text without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < size:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), seed=len(words))], np.uint64)
    return np.unique(windows(hashes.of(words), size))
