"""Suffix order and longest-previous-factor arrays of byte strings."""

from __future__ import annotations

import numpy as np


def nearest_smaller(values: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For every entry the index of the nearest smaller entry before and after it, or -1."""
    before, after, open_ = [-1] * len(values), [-1] * len(values), []
    for i, v in enumerate(values):
        while open_ and values[open_[-1]] > v:
            after[open_.pop()] = i
        if open_:
            before[i] = open_[-1]
        open_.append(i)
    return np.array(before, np.int64), np.array(after, np.int64)


def prefix_ranks(data: np.ndarray, length: int) -> list[np.ndarray]:
    """For each power of two up to ``length``, the order of the strings of that many bytes at every place."""
    # Each level pairs up the one before.
    ranks, span = [data.astype(np.int64)], 1
    while 2 * span <= length:
        low = ranks[-1]
        ranks.append(np.unique(low[:-span] << 32 | low[span:], return_inverse=True)[1].astype(np.int64))
        span *= 2
    return ranks


def previous_factors(ranks: list[np.ndarray], starts: np.ndarray, position: np.ndarray, length: int) -> np.ndarray:
    """Longest match of each string with one of smaller ``position``, up to ``length`` bytes.

    The strings are the ``length`` bytes from every place in ``starts`` on, in the data that
    ``ranks`` were made from by ``prefix_ranks``. In suffix order, the longest earlier match of a string is with the
    nearest neighbour, before or after it, whose position is smaller.
    """
    if not len(starts):
        return np.zeros(0, np.int64)
    span = 1 << (len(ranks) - 1)
    order = np.lexsort((position, ranks[-1][starts + length - span], ranks[-1][starts]))
    at, places = starts[order], np.argsort(np.argsort(position[order], kind="stable"), kind="stable").tolist()

    def common(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        shared = np.zeros(len(i), np.int64)
        for k in reversed(range(len(ranks))):
            for _ in range(2 if k == len(ranks) - 1 else 1):
                a, b = i + shared, j + shared
                fits = shared + (1 << k) <= length
                a, b = np.where(fits, a, 0), np.where(fits, b, 0)
                shared += (fits & (ranks[k][a] == ranks[k][b])).astype(np.int64) << k
        return shared

    longest = np.zeros(len(starts), np.int64)
    for near in nearest_smaller(places):
        has = np.flatnonzero(near >= 0)
        longest[has] = np.maximum(longest[has], common(at[has], at[near[has]]))
    out = np.empty(len(starts), np.int64)
    out[order] = longest
    return out
