"""Suffix arrays of byte texts by two-stage sorting, with numpy."""

from __future__ import annotations

import numpy as np

_WORD = 8


def words_at(text: np.ndarray) -> np.ndarray:
    """For each position the next eight bytes as one number that sorts like them; zeros follow the end."""
    padded = np.concatenate([text, np.zeros(_WORD, np.uint8)])
    return np.ndarray((len(text),), ">u8", padded.data, strides=(1,)).astype(np.uint64)


def suffix_array(text: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """Positions of all suffixes, ordered at least by their first `depth` bytes.

    Only suffixes smaller than their successor are sorted directly.  Every other
    suffix starts with a byte no smaller than its successor's first, so scanning
    the buckets of first bytes upwards meets each successor before the suffix
    itself, and puts the suffix at the next place of its own bucket.
    """
    n = len(text)
    following = np.append(text[1:].astype(np.int16), -1)
    turns = np.flatnonzero(text != following)
    next_turn = turns[np.searchsorted(turns, np.arange(n))]
    larger = text[next_turn] > following[next_turn]

    direct = _sorted_directly(np.flatnonzero(~larger), words, depth)
    starts = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([n - 1]))
    done = []
    for byte in range(256):
        wave = np.concatenate(waiting[byte]) if waiting[byte] else direct[:0]
        bucket = []
        while len(wave):
            bucket.append(wave)
            before = wave[wave > 0] - 1
            wave = before[text[before] == byte]
        bucket.append(direct[starts[byte]:starts[byte + 1]])
        placed = np.concatenate(bucket)
        before = placed[placed > 0] - 1
        before = before[larger[before] & (text[before] > byte)]
        firsts = text[before]
        order = np.argsort(firsts, kind="stable")
        cuts = np.searchsorted(firsts[order], np.arange(byte + 1, 257))
        for b, low, high in zip(range(byte + 1, 256), cuts, cuts[1:]):
            if low < high:
                waiting[b].append(before[order[low:high]])
        done.append(placed)
    return np.concatenate(done)


def _sorted_directly(found: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by eight bytes at a time, each time only those still equal."""
    if not len(found):
        return found
    order = found[np.argsort(words[found])]
    groups = np.cumsum(np.append(True, words[order[1:]] != words[order[:-1]]))
    for at in range(_WORD, depth, _WORD):
        same = groups[1:] == groups[:-1]
        tied = np.flatnonzero(np.append(same, False) | np.append(False, same))
        if not len(tied):
            break
        inside = order[tied]
        keys = np.where(inside + at < len(words), words[np.minimum(inside + at, len(words) - 1)], 0)
        place = np.lexsort((keys, groups[tied]))
        order[tied], keys = inside[place], keys[place]
        split = np.zeros(len(order), np.int64)
        split[tied[1:]] = (keys[1:] != keys[:-1]) & (groups[tied[1:]] == groups[tied[:-1]])
        groups = groups + np.cumsum(split)
    return order


def agree(order: np.ndarray, words: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix in `order` shares its first `length` bytes with the one before it."""
    last = len(words) - 1
    same = np.ones(len(order) - 1, bool)
    for at in [*range(0, length - _WORD, _WORD), length - _WORD]:
        w = words[np.minimum(order + at, last)]
        same &= w[1:] == w[:-1]
    return np.append(False, same)
