"""Words of whole text columns as numpy arrays, without a Python object per word.

An Arrow string column already is one run of UTF-8 bytes with row offsets. Words are runs
of bytes of a given class in it, so their bounds, 64-bit hashes and window hashes come from
array operations over a block of rows. Blocks are cut by bytes, so memory stays bounded
however long the rows of a batch are; only a single text longer than a block needs more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 8 << 20
_SEED = 0x9E3779B97F4A7C15
_STEP = 0xD6E8FEB86659FD93

#: Bytes of words that white space separates.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes of words made of letters, digits and everything beyond ASCII (after lower-casing).
ALNUM = np.zeros(256, bool)
ALNUM[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that close inputs give unrelated outputs."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its row offsets; nulls are empty texts."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    rows = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, np.uint8), rows - rows[0]
    return np.frombuffer(data, np.uint8)[rows[0]:rows[-1]], rows - rows[0]


@dataclass
class Words:
    """The words of a block of texts: row, byte bounds in ``data``, in reading order."""

    data: np.ndarray
    offsets: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def per_row(self) -> np.ndarray:
        return np.bincount(self.row, minlength=self.rows)

    def first_of_row(self) -> np.ndarray:
        """For each row and one past the last, the index of its first word."""
        return np.concatenate(([0], np.cumsum(self.per_row())))

    def word(self, i: int) -> bytes:
        return self.data[self.start[i]:self.end[i]].tobytes()

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes, taken eight at a time."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        eight = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        size = self.end - self.start
        # Most words have eight bytes at most, so the first ones are taken of all words at once.
        left = np.minimum(size, 8).astype(np.uint64)
        part = eight[self.start] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - left * np.uint64(8)))
        out = mix(mix(size.astype(np.uint64) + np.uint64(_SEED)) ^ part)
        done = 8
        at = np.flatnonzero(size > done)
        while len(at):
            left = np.minimum(size[at] - done, 8).astype(np.uint64)
            part = eight[self.start[at] + done] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - left * np.uint64(8)))
            out[at] = mix(out[at] ^ part)
            done += 8
            at = at[size[at] > done]
        return out

    def windows(self, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``n`` words within one row."""
        if len(hashes) < n:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        first = np.flatnonzero(self.row[:len(hashes) - n + 1] == self.row[n - 1:])
        return first, mix(_combine(hashes, n)[first])


def _combine(hashes: np.ndarray, n: int) -> np.ndarray:
    total = hashes[:len(hashes) - n + 1].copy()
    for k in range(1, n):
        total *= np.uint64(_STEP)
        total += hashes[k:len(hashes) - n + 1 + k]
    return total


def sequence_hash(hashes: np.ndarray) -> np.uint64:
    """The window hash of one whole sequence of words."""
    return mix(_combine(hashes, len(hashes)))[0]


def split_words(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray, lower: bool = True) -> Words:
    """Words of the texts ``data[offsets[i]:offsets[i + 1]]``: runs of bytes in ``classes``."""
    if lower:
        data = _LOWER[data]
    inside = classes[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(start, offsets)))
    return Words(data, offsets, row, start, end)


def row_blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Blocks of rows as (first row, row after the last, bytes, offsets), about ``size`` bytes each."""
    data, offsets = text_bytes(column)
    i, n = 0, len(column)
    while i < n:
        j = min(n, max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, side="right")) - 1))
        yield i, j, data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        i = j


def word_blocks(column: pa.Array, classes: np.ndarray, lower: bool = True, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, Words]]:
    for i, j, data, offsets in row_blocks(column, size):
        yield i, j, split_words(data, offsets, classes, lower)
