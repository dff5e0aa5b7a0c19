"""Words, shingles and lines of many texts as arrays: one numpy step for a whole Arrow batch.

Words are runs of characters other than the space and the controls 9 to 13. All texts of a
batch lie in one byte array. The hash of any stretch of it is the difference of two prefix
sums of a polynomial modulo 2^64, so words of any length cost the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BASE = 0x9E3779B97F4A7C15
# Bytes of text that are handled at once; a longer text is alone.
AT_ONCE = 8_000_000


@lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE^i and BASE^-i modulo 2^64 for i below ``size``."""
    both = []
    for base in (BASE, pow(BASE, -1, 2**64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each stretch ``values[start:end]``, equal for equal stretches."""
    size = 1 << max(16, int(len(values)).bit_length())
    up, down = powers(size)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


class Texts:
    """The texts of one batch; a null text is empty. Words end at the bytes that ``gaps`` marks."""

    def __init__(self, column: pa.Array, gaps: np.ndarray = SPACE):
        column = column.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        raw = column.buffers()[2]
        self.data = (np.frombuffer(raw, np.uint8) if raw else np.zeros(0, np.uint8))[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]
        text = ~gaps[self.data]
        edge = np.zeros(len(text) + 1, bool)
        edge[self.offsets] = True
        before = np.concatenate([[False], text[:-1]]) if len(text) else text
        after = np.concatenate([text[1:], [False]]) if len(text) else text
        self.starts = np.flatnonzero(text & (~before | edge[:-1]))
        self.ends = np.flatnonzero(text & (~after | edge[1:])) + 1
        # Word i belongs to the text whose range in ``first`` holds it.
        self.first = np.searchsorted(self.starts, self.offsets)
        self.count = np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.count)), self.count)

    def words(self, lower: bool = True) -> np.ndarray:
        """A hash of each word, with A-Z as a-z if ``lower``."""
        return spans(LOWER[self.data] if lower else self.data, self.starts, self.ends)

    def windows(self, words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of each ``width`` consecutive ``words`` of a text, and the number of their first word."""
        start = np.arange(len(self.starts))
        start = start[start + width <= np.repeat(self.first[1:], self.count)]
        return spans(words, start, start + width), start


def parts(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about AT_ONCE bytes of text each."""
    lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    group = np.cumsum(lengths) // AT_ONCE
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(group)) + 1, [batch.num_rows]])
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
