"""Words of many texts at once, found on the UTF-8 bytes that Arrow batches hold.

Splitting and hashing run over whole arrays of bytes, so their cost is a few
nanoseconds a byte and no Python string is made.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE = 1 << 18
FACTOR = 0x9E3779B97F4A7C15
#: One random number per byte value; both cases of an ASCII letter share one in LOWER.
EXACT = np.random.RandomState(3).randint(1, 1 << 62, 256, np.int64).astype(np.uint64)
LOWER = EXACT.copy()
LOWER[65:91] = EXACT[97:123]


def bytes_of(*ranges: tuple[int, int]) -> np.ndarray:
    """Table over byte values that is true inside the given ranges, both ends included."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


#: Words between blanks, and words of ASCII letters, digits and any characters beyond ASCII.
BETWEEN_BLANKS = ~bytes_of((0x20, 0x20), (0x09, 0x0D))
ALPHANUMERIC = bytes_of((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def _powers(factor: int, n: int) -> np.ndarray:
    out = np.full(n, factor, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


POWERS = _powers(FACTOR, PIECE)
INVERSES = _powers(pow(FACTOR, -1, 1 << 64), PIECE)


@dataclass
class Texts:
    """Some texts, one after the other in ``data``; text i lies between ``edges[i]`` and ``edges[i + 1]``."""

    rows: slice
    data: np.ndarray
    edges: np.ndarray

    def words(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First byte of each word, the byte after it, and per text the number of its first word (one more at the end)."""
        held = inside[self.data]
        follows, precedes = np.zeros_like(held), np.zeros_like(held)
        follows[1:], precedes[:-1] = held[:-1], held[1:]
        inner = self.edges[(self.edges > 0) & (self.edges < len(held))]
        follows[inner] = False
        precedes[inner - 1] = False
        starts = np.flatnonzero(held & ~follows)
        return starts, np.flatnonzero(held & ~precedes) + 1, np.searchsorted(starts, self.edges)

    def count(self, wanted: np.ndarray) -> np.ndarray:
        """Bytes of each text for which the table ``wanted`` is true."""
        places = np.flatnonzero(wanted[self.data])
        return np.diff(np.searchsorted(places, self.edges))


def text_groups(column: pa.Array, max_bytes: int = 1_000_000) -> Iterator[Texts]:
    """The texts of an Arrow column in groups of about ``max_bytes``; nulls count as empty texts."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    edges = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(edges, edges[first] + max_bytes, "right")) - 1)
        last = min(last, len(column))
        yield Texts(slice(first, last), data[edges[first] : edges[last]], edges[first : last + 1] - edges[first])
        first = last


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """64-bit hash of each word; equal words have equal hashes in any text.

    A running total of the weighted bytes gives every word by one subtraction.
    """
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + PIECE, "right")))
        size = int(ends[j - 1] - base)
        powers, inverses = POWERS, INVERSES
        if size > PIECE:  # one very long word
            powers, inverses = _powers(FACTOR, size), INVERSES
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(codes[data[base : ends[j - 1]]] * powers[:size], out=total[1:])
        out[i:j] = (total[ends[i:j] - base] - total[starts[i:j] - base]) * inverses[starts[i:j] - base]
        i = j
    return (out ^ (out >> np.uint64(32))) * np.uint64(FACTOR)
