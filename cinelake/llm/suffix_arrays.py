"""Suffix arrays and common prefixes in numpy."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Suffixes of an array of bytes or of 32-bit numbers (0 or more) in order. Sorted by their first 64
    bits; then groups of suffixes that are still equal, and only those, are refined by the rank of
    what follows, at doubling distance."""
    n = len(text)
    ahead, bits = (8, np.uint64(8)) if text.dtype == np.uint8 else (2, np.uint64(32))
    padded = np.concatenate((text, np.zeros(8, text.dtype))).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for i in range(ahead):
        key = (key << bits) | padded[i:i + n]
    order = np.argsort(key)
    rank = np.zeros(2 * n + 8, np.int64)  # 0 stands for the end of the text
    slots, key = np.arange(n), key[order]
    while True:
        new = np.concatenate(([True], key[1:] != key[:-1]))
        rank[order[slots]] = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))] + 1
        alone = new & np.concatenate((new[1:], [True]))
        slots = slots[~alone]
        if not len(slots):
            return order
        some = order[slots]
        key = (rank[some] << 32) | rank[some + ahead]
        if ahead >= n:  # zeros at the end look like the padding; only their number tells them apart
            key = (rank[some] << 32) | (n - some)
        by = np.argsort(key)
        order[slots], key, ahead = some[by], key[by], min(2 * ahead, n)


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length of the prefix that each suffix, in sorted order, shares with the one before it.

    By Kasai's rule a suffix shares one item less than the suffix one place to its left in the text,
    unless the items left of it and of its neighbour differ; only then are items compared."""
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    left = np.concatenate(([-1], text.astype(np.int64)))
    fresh = np.flatnonzero((before < 1) | (np.arange(n) < 1) | (left[:n] != left[np.maximum(before, 0)]))
    shared = np.zeros(n, np.int64)
    open_, other = fresh[before[fresh] >= 0], before[fresh[before[fresh] >= 0]]
    padded = np.concatenate((text, np.zeros(8, text.dtype)))
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    length = np.zeros(len(open_), np.int64)
    active = np.arange(len(open_))
    while len(active):
        a, b = open_[active] + length[active], other[active] + length[active]
        room = n - np.maximum(a, b)
        differ = words[np.minimum(a, n)] != words[np.minimum(b, n)]
        step = np.minimum(np.where(differ.any(axis=1), differ.argmax(axis=1), 8), room)
        length[active] += step
        active = active[step == 8]
    shared[open_] = length
    reach = np.zeros(n, np.int64)
    reach[fresh] = shared[fresh] + fresh
    return (np.maximum.accumulate(reach) - np.arange(n))[order]
