"""Suffix arrays by two-stage sorting."""

from __future__ import annotations

import numpy as np


def words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number that sorts like them."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    out = np.zeros(len(data), dtype=np.uint64)
    for i in range(8):
        out = (out << np.uint64(8)) | padded[i : i + len(data)]
    return out


def _rising(data: np.ndarray) -> np.ndarray:
    """Which suffixes are smaller than their successors.  In a run of one byte,
    the byte after the run decides."""
    last = np.flatnonzero(np.append(data[1:] != data[:-1], True))
    after = np.append(data[last[:-1] + 1] > data[last[:-1]], False)
    return np.repeat(after, np.diff(np.concatenate(([-1], last))))


def _sorted_directly(starts: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` by the ``depth`` bytes at each, eight at a time while they tie."""
    keys = words[starts]
    starts = starts[np.argsort(keys, kind="stable")]
    keys = words[starts]
    rank = np.cumsum(np.concatenate(([0], keys[1:] != keys[:-1])))
    for at in range(8, depth, 8):
        same = rank[1:] == rank[:-1]
        tied = np.flatnonzero(np.append(same, False) | np.concatenate(([False], same)))
        if not len(tied):
            break
        next_words = np.append(words, np.uint64(0))[np.minimum(starts[tied] + at, len(words))]
        order = np.lexsort((next_words, rank[tied]))
        starts[tied] = starts[tied][order]
        next_words = next_words[order]
        new = np.zeros(len(starts), dtype=np.int64)
        new[tied[1:]] = next_words[1:] != next_words[:-1]
        new[1:] |= rank[1:] != rank[:-1]
        rank = np.cumsum(new)
    return starts


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Starts of the suffixes of ``data`` in order of their first ``depth`` bytes.

    Only suffixes that are smaller than their successors are sorted directly.  Every
    other one follows from its successor's place: the buckets of first bytes are
    scanned in order, and each suffix met puts its predecessor next in its bucket."""
    if not len(data):
        return np.zeros(0, dtype=np.int64)
    rising = _rising(data)
    direct = _sorted_directly(np.flatnonzero(rising), words_at(data), depth) if rising.any() else np.zeros(0, np.int64)
    first_bytes = data[direct]
    bounds = np.searchsorted(first_bytes, np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[data[-1]].append(np.array([len(data) - 1]))
    out = []

    def put_predecessors(met: np.ndarray) -> None:
        before = met[met > 0] - 1
        before = before[~rising[before]]
        order = np.argsort(data[before], kind="stable")
        before = before[order]
        buckets, at = np.unique(data[before], return_index=True)
        for bucket, part in zip(buckets, np.split(before, at[1:])):
            induced[bucket].append(part)

    for byte in range(256):
        parts = induced[byte]
        # A run of one byte adds to the bucket that is being scanned.
        done = 0
        while done < len(parts):
            part = parts[done]
            done += 1
            put_predecessors(part)
        own = direct[bounds[byte] : bounds[byte + 1]]
        if len(own):
            put_predecessors(own)
        out += [*parts, own]
    return np.concatenate(out)
