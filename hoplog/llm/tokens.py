"""Words and window hashes of whole Arrow batches, as numpy arrays.

Texts of a batch lie one after the other in one buffer, so an array operation
over the buffer handles all of them at once.  Batches are cut into pieces of a
few MB, which bounds the memory of a task by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

#: Texts are handled together up to this many bytes.
PIECE_BYTES = 2 << 20

BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
#: ASCII characters that are neither letters nor digits.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4D)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@cache
def _byte_values(salt: int) -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASES[0]) + np.uint64(salt))


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, as far as asked for."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 2**64)
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = max(n, 2 * len(self.up), 1 << 16)
            for name, base in (("up", self.base), ("down", self.inverse)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))
        return self.up[:n], self.down[:n]


@cache
def _powers(which: int) -> _Powers:
    return _Powers(_BASES[which])


def _running(values: np.ndarray, which: int) -> np.ndarray:
    """Sums of values times powers of their place, before each place."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(which).get(len(values))[0], out=out[1:])
    return out


def _between(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, which: int) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * _powers(which).get(len(sums))[1][starts])


def window_hashes(values: np.ndarray, size: int, which: int = 0) -> np.ndarray:
    """Hash of ``size`` values in a row from each place on; empty if there are fewer."""
    n = len(values) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = _running(values, which)
    return mix((sums[size:] - sums[:n]) * _powers(which).get(len(sums))[1][:n])


#: First and last characters of the scripts that put no blanks between words: Thai and Lao, Myanmar, Khmer, kana with
#: the marks before them, Chinese characters, full-width forms, and rarer Chinese characters.
UNSPACED = (
    ("\u0e00", "\u0eff"), ("\u1000", "\u109f"), ("\u1780", "\u17ff"), ("\u3000", "\u30ff"), ("\u3400", "\u9fff"),
    ("\uff00", "\uff9f"), ("\U00020000", "\U0003ffff"),
)


def _unspaced_edges(data: np.ndarray) -> np.ndarray:
    """Where characters of unspaced scripts begin and end in UTF-8 bytes."""
    at = np.flatnonzero(data >= 0xE0)
    size = np.where(data[at] >= 0xF0, 4, 3)
    code = np.zeros(len(at), np.int64)
    for i in range(4):
        byte = data[np.minimum(at + i, len(data) - 1)].astype(np.int64)
        code = np.where(i < size, code << 8 | byte, code)
    found = np.zeros(len(at), bool)
    for first, last in UNSPACED:
        low, high = (int.from_bytes(c.encode(), "big") for c in (first, last))
        found |= (code >= low) & (code <= high)
    return np.concatenate([at[found], at[found] + size[found]])


@dataclass
class Piece:
    """Some rows of a batch: ``data`` holds their texts, ``bounds`` where each begins and the last ends."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def byte_values(self, salt: int = 0) -> np.ndarray:
        return _byte_values(salt)[self.data]

    def words(self, separators: np.ndarray = BLANK, split_unspaced: bool = False) -> Words:
        """Runs of bytes between separators; on demand each character of a script without blanks is a word."""
        inside = ~separators[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.bounds] = True
        if split_unspaced:
            edge[_unspaced_edges(self.data)] = True
        starts = inside.copy()
        starts[1:] &= ~inside[:-1] | edge[1:-1]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | edge[1:-1]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        return Words(self, starts, ends, np.searchsorted(starts, self.bounds))


@dataclass
class Words:
    """The words of a piece: byte ranges, and per row where its words begin among all (one entry more than rows)."""

    piece: Piece
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self, lower: bool = False, which: int = 0) -> np.ndarray:
        data = LOWER[self.piece.data] if lower else self.piece.data
        return _between(_running(_byte_values(which)[data], which), self.starts, self.ends, which)

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.piece)), np.diff(self.bounds))


def pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[Piece]:
    """Cut a column of texts without NULLs into pieces of whole texts."""
    column = texts.cast(pa.large_binary())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, side="right")) - 1)
        end = min(end, len(column))
        yield Piece(row, data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row])
        row = end
