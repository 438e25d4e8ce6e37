"""Vectorised hashing of spans of text, shared by the text operators.

Texts arrive as Arrow string columns. They are worked on in chunks of whole documents, a few
megabytes at a time, as one byte array each, so memory is bounded by the chunk or by the longest
single document. A span's hash depends on its bytes alone, not on where it stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


class Chunk(NamedTuple):
    """Whole documents: rows first_row.. of the column, their bytes, and where each starts."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The column's UTF-8 bytes in chunks of whole documents; null counts as empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return
    _, offsets, values = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
        own = bounds[row : last + 1]
        yield Chunk(row, data[own[0] : own[-1]], own - own[0])
        row = last


def powers(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count-1) modulo 2**64, kept between calls."""
    if len(_powers[base]) < count:
        table = np.full(max(count, 2 * CHUNK_BYTES), base, np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order."""
    values = np.sort(values)
    keep = np.ones(len(values), bool)
    keep[1:] = values[1:] != values[:-1]
    return values[keep]


class SpanHasher:
    """Hashes any span of an array of bytes or 64-bit hashes in constant time after one pass over it."""

    def __init__(self, data: np.ndarray):
        codes = _BYTE_CODES[data] if data.dtype == np.uint8 else data
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes * powers(_BASE, len(data)), out=self.sums[1:])
        self.back = powers(_INVERSE, len(data) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document of each longest run of marked bytes; runs end with their document."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(inside))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(bounds, starts, "right") - 1


def joined(items: np.ndarray, owner: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and owner of every run of `length` consecutive items that belong to one owner."""
    count = len(items) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, owner.dtype)
    total = np.zeros(count, np.uint64)
    for k in range(length):
        total = total * np.uint64(_BASE) + items[k : k + count]
    whole = owner[:count] == owner[length - 1 :]
    return mix(total[whole]), owner[:count][whole]


def signed(values: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's long type holds them."""
    return np.ascontiguousarray(values, np.uint64).view(np.int64)
