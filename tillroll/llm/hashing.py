"""Hashes of words, word shingles and byte windows over whole Arrow columns.

Texts are handled as UTF-8 bytes, several documents at a time, with one
polynomial prefix sum (modulo 2**64) per block of documents: the hash of any
byte range is then a subtraction and a product, so words, shingles and
fixed-length windows need no Python loop over characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
# White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])

_random = np.random.default_rng(20240607)
EXACT_CODES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
# The same codes with A-Z taken as a-z.
FOLDED_CODES = EXACT_CODES.copy()
FOLDED_CODES[65:91] = EXACT_CODES[97:123]

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), BASE if kind == "up" else BASE_INVERSE, np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


@dataclass
class Block:
    """Consecutive rows of a text column: their bytes end to end, row ``i`` at ``ends[i]:ends[i + 1]``."""

    first: int
    data: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.ends) - 1

    def prefix(self, codes: np.ndarray = EXACT_CODES) -> np.ndarray:
        """Running polynomial sums; entry ``i`` covers the first ``i`` bytes."""
        out = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(codes[self.data] * _power("up", len(self.data)), out=out[1:])
        return out


def range_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Position-independent hashes of the byte ranges ``start:end``."""
    return mix((prefix[end] - prefix[start]) * _power("down", len(prefix))[start] + (end - start).astype(np.uint64))


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of about ``limit`` bytes; a longer row is a block of its own. Null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
        yield Block(row, data[ends[row] : ends[last]], ends[row : last + 1] - ends[row])
        row = last


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    span, low = 1, values
    while 2 * span <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    rest = width - span
    return np.minimum(low[: len(low) - rest], low[rest:])


def anchored_runs(block: Block, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split the starts of all ``length``-byte strings of the rows into runs with one anchor.

    The anchor of a string is the smallest hash of the ``gram``-byte strings
    in it, the leftmost if it occurs twice. So equal strings have equal
    anchors wherever they stand, and a run has ``length - gram + 1`` starts
    at most. Returns the first start of each run, the last one and the anchor.
    """
    n = len(block.data) - length + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.arange(len(block.data) - gram + 1)
    grams = range_hash(block.prefix(), at, at + gram)
    # The low bits carry the place, so that one minimum finds both.
    low = np.uint64((1 << max(24, int(len(at)).bit_length())) - 1)
    place = sliding_minimum((grams & ~low) | at.astype(np.uint64), length - gram + 1) & low
    fits = np.repeat(block.ends[1:], np.diff(block.ends))[:n] - at[:n] >= length
    same = place[1:] == place[:-1]
    first, last = fits.copy(), fits.copy()
    first[1:] &= ~(same & fits[:-1])
    last[:-1] &= ~(same & fits[1:])
    first = np.flatnonzero(first)
    return first, np.flatnonzero(last), grams[place[first].astype(np.int64)]


def words(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word of the block, and the range of words of each row."""
    inside = ~SPACES[block.data]
    opens = np.zeros(len(inside) + 1, bool)
    opens[block.ends] = True
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1] | opens[1:-1]
    end[:-1] &= ~inside[1:] | opens[1:-1]
    start, end = np.flatnonzero(start), np.flatnonzero(end) + 1
    return start, end, np.searchsorted(start, block.ends)


def shingles(block: Block, size: int) -> Iterator[np.ndarray]:
    """Per row, the sorted distinct hashes of its ``size``-word shingles, with A-Z lower-cased.

    A row with fewer words has one shingle, its whole sequence of words; a
    row without words has none.
    """
    start, end, rows = words(block)
    word = range_hash(block.prefix(FOLDED_CODES), start, end)
    run = np.zeros(max(0, len(word) - size + 1), np.uint64)
    for k in range(size):
        run = run * BASE + word[k : k + len(run)]
    run = mix(run)
    for a, b in zip(rows[:-1], rows[1:], strict=True):
        if b - a >= size:
            yield np.unique(run[a : b - size + 1])
        elif b > a:
            whole = np.array([b - a], np.uint64)
            for k in range(a, b):
                whole = mix(whole * BASE + word[k : k + 1])
            yield whole
        else:
            yield np.zeros(0, np.uint64)
