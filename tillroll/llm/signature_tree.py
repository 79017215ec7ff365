"""Signature trees: sets under OR-combined bitmaps, joined by dual traversal."""

from __future__ import annotations

import numpy as np

LEAF = 64
FANOUT = 8


class SignatureTree:
    """A hierarchy over sets of 64-bit tokens.

    Every node holds the OR of its sets' token bitmaps, their smallest size
    and the largest number of tokens that share a bit with another token of
    their set. Two sets below two nodes have at most as many common tokens
    as the nodes have common bits, plus the smaller of those surpluses.
    """

    def __init__(self, sets: list[np.ndarray]):
        # Near sets mostly share their smallest token, so sorting by it puts them below one node.
        self.order = np.array(sorted(range(len(sets)), key=lambda i: (int(sets[i][0]), len(sets[i]))))
        self.sets = [sets[i] for i in self.order]
        sizes = np.array([len(s) for s in self.sets], np.int64)
        bits = 1 << int(np.clip(np.ceil(np.log2(8 * np.median(sizes))), 9, 15))
        maps = np.empty((len(sets), bits // 64), np.uint64)
        for row, tokens in zip(maps, self.sets, strict=True):
            flags = np.zeros(bits, bool)
            flags[tokens & np.uint64(bits - 1)] = True
            row[:] = np.packbits(flags).view(np.uint64)
        surplus = sizes - np.bitwise_count(maps).sum(1, dtype=np.int64)
        self.levels = [(maps, sizes, surplus)]
        step = LEAF
        while len(self.levels) == 1 or len(maps) > 1:
            cuts = np.arange(0, len(maps), step)
            maps = np.bitwise_or.reduceat(maps, cuts)
            sizes = np.minimum.reduceat(sizes, cuts)
            surplus = np.maximum.reduceat(surplus, cuts)
            self.levels.append((maps, sizes, surplus))
            step = FANOUT

    def may_link(self, level: int, left: slice, right: slice, percent: int) -> np.ndarray:
        """For nodes ``left`` x ``right`` of a level: can any two sets below them reach the similarity?"""
        maps, sizes, surplus = self.levels[level]
        common = np.bitwise_count(maps[left, None] & maps[None, right]).sum(2, dtype=np.int64)
        common += np.minimum(surplus[left, None], surplus[None, right])
        return common * (100 + percent) >= percent * (sizes[left, None] + sizes[None, right])


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Components of the sets whose Jaccard similarity is at least ``percent`` / 100.

    ``sets`` are non-empty sorted arrays of distinct tokens. Returns for each
    set the position of one fixed member of its component. Pairs that are
    already connected aren't compared again, so a family of thousands of near
    copies costs about one exact comparison for each member.
    """
    tree = SignatureTree(sets)
    parent = list(range(len(sets)))

    def find(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def compare(left: slice, right: slice) -> None:
        hits = tree.may_link(0, left, right, percent)
        for i, j in np.argwhere(hits):
            i, j = int(i) + left.start, int(j) + right.start
            if i < j and (a := find(i)) != (b := find(j)):
                x, y = tree.sets[i], tree.sets[j]
                common = len(np.intersect1d(x, y, assume_unique=True))
                if common * (100 + percent) >= percent * (len(x) + len(y)):
                    parent[max(a, b)] = min(a, b)

    pending = [(len(tree.levels) - 1, 0, 0)]
    while pending:
        level, i, j = pending.pop()
        step = LEAF if level == 1 else FANOUT
        n = len(tree.levels[level - 1][1])
        left, right = (slice(k * step, min(n, (k + 1) * step)) for k in (i, j))
        if level == 1:
            compare(left, right)
        else:
            hits = np.argwhere(tree.may_link(level - 1, left, right, percent)) + (left.start, right.start)
            pending += [(level - 1, int(a), int(b)) for a, b in hits[::-1] if a <= b]
    out = np.empty(len(sets), np.int64)
    out[tree.order] = tree.order[[find(i) for i in range(len(sets))]]
    return out
