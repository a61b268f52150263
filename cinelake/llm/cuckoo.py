"""Cuckoo filters over 16-byte keys: sets that may claim a key too many, never one too few, and allow deletion."""

from __future__ import annotations

import numpy as np

SLOTS = 4  # 16-bit fingerprints in a bucket; 0 is a free slot
MAX_LOAD = 0.8
MAX_ROUNDS = 200


def places(keys: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each key's fingerprint and its two buckets; either follows from the other and the fingerprint."""
    words = np.frombuffer(b"".join(keys), "<u8")[::2]
    prints = (words % np.uint64(65535) + np.uint64(1)).astype(np.uint16)
    first = (words >> np.uint64(20)).astype(np.int64) & (buckets - 1)
    return prints, first, other_bucket(first, prints, buckets)


def other_bucket(bucket: np.ndarray, prints: np.ndarray, buckets: int) -> np.ndarray:
    return bucket ^ (prints.astype(np.int64) * 0x5BD1E995 >> 7 & (buckets - 1))


def turn_in_group(groups: np.ndarray) -> np.ndarray:
    """For each entry how many equal ones stand before it."""
    order = np.argsort(groups, kind="stable")
    ordered = groups[order]
    starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    turn = np.empty(len(groups), np.int64)
    turn[order] = np.arange(len(groups)) - np.repeat(starts, np.diff(np.append(starts, len(groups))))
    return turn


def build(keys: list[bytes]) -> np.ndarray:
    """A filter holding ``keys``, with room for them at ``MAX_LOAD``."""
    buckets = 1 << max(0, int(np.ceil(np.log2(max(1, len(keys)) / SLOTS / MAX_LOAD))))
    while (table := _filled(keys, buckets)) is None:
        buckets *= 2
    return table


def _filled(keys: list[bytes], buckets: int) -> np.ndarray | None:
    """All keys placed in rounds: each takes a free slot of its bucket, or else the place of an older
    fingerprint, which moves on to its other bucket. None if some never find a place."""
    table = np.zeros((buckets, SLOTS), np.uint16)
    prints, bucket, _ = places(keys, buckets)
    for number in range(MAX_ROUNDS):
        if not len(prints):
            return table
        free = table[bucket] == 0
        slot = (free.cumsum(axis=1) == turn_in_group(bucket)[:, None] + 1) & free
        placed = slot.any(axis=1)
        table[bucket[placed], slot[placed].argmax(axis=1)] = prints[placed]
        prints, bucket = prints[~placed], bucket[~placed]
        moving = turn_in_group(bucket) == 0  # one per bucket throws out another; the rest try their other bucket
        thrown = table[bucket[moving], number % SLOTS].copy()
        table[bucket[moving], number % SLOTS] = prints[moving]
        prints[moving] = thrown
        bucket = other_bucket(bucket, prints, buckets)
    return None


def contains(table: np.ndarray, keys: list[bytes]) -> np.ndarray:
    prints, first, second = places(keys, len(table))
    return ((table[first] == prints[:, None]) | (table[second] == prints[:, None])).any(axis=1)


def delete(table: np.ndarray, keys: list[bytes]) -> None:
    """Take out keys that were put in; each frees one slot."""
    for own, *buckets in zip(*(values.tolist() for values in places(keys, len(table)))):
        bucket = next(bucket for bucket in buckets if own in table[bucket])
        table[bucket, int((table[bucket] == own).argmax())] = 0
