"""Fixed-width bit packing of token ids: each id takes the fewest bits the vocabulary needs.

Ids are laid out back to back, lowest bit first, so any id can be read on its own from its
position, and a whole range unpacks with a few numpy operations.
"""

from __future__ import annotations

import numpy as np


def width_for(vocabulary_size: int) -> int:
    """Bits that hold every id below `vocabulary_size`."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, width: int) -> bytes:
    """The ids' lowest `width` bits, back to back."""
    if width in (8, 16, 32):
        return np.ascontiguousarray(ids, f"<u{width // 8}").tobytes()
    places = np.arange(width, dtype=np.uint32)
    parts = []
    # 2**16 ids at a time fill whole bytes and keep the bit matrix small.
    for first in range(0, len(ids), 1 << 16):
        own = np.asarray(ids[first : first + (1 << 16)], np.uint32)
        bits = ((own[:, None] >> places) & 1).astype(np.uint8)
        parts.append(np.packbits(bits.ravel(), bitorder="little").tobytes())
    return b"".join(parts)


def unpack(packed: bytes, width: int, first: int, count: int) -> np.ndarray:
    """`count` ids from position `first`, read without touching the rest."""
    if width in (8, 16, 32):
        return np.frombuffer(packed, f"<u{width // 8}", count, first * width // 8).astype(np.uint32)
    low = first * width // 8
    data = np.frombuffer(packed, np.uint8)[low : ((first + count) * width + 7) // 8]
    data = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    at = (first + np.arange(count, dtype=np.int64)) * width - 8 * low
    byte, shift = at >> 3, (at & 7).astype(np.uint64)
    word = np.zeros(count, np.uint64)
    for k in range(5):
        word |= data[byte + k] << np.uint64(8 * k)
    return ((word >> shift) & np.uint64((1 << width) - 1)).astype(np.uint32)
