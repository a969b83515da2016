"""Vectorised word hashing over Arrow text columns.

Texts are read as UTF-8 bytes, whole batches at a time: a table says which
bytes belong to words, and each word gets a 64-bit polynomial hash.  Memory
is bounded by the slice of rows in hand, so a very long text costs only its
own size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; rows are grouped into slices of about this size.
SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15 | 1
_FOLD = np.uint64(0xD6E8FEB86659FD93)
_MASK = (1 << 64) - 1


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base & _MASK, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


class _Tables:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up = _powers(_BASE, n)
            self.down = _powers(pow(_BASE, -1, 1 << 64), n)
        return self.up, self.down


_TABLES = _Tables()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = x ^ (x >> np.uint64(32))
    x = x * _FOLD
    x = x ^ (x >> np.uint64(32))
    x = x * _FOLD
    return x ^ (x >> np.uint64(32))


def byte_table(separators: bytes) -> np.ndarray:
    """True for the bytes that belong to words."""
    inside = np.ones(256, dtype=bool)
    inside[list(separators)] = False
    return inside


#: Words end at ASCII white space only.
SPACED = byte_table(bytes([0x20, *range(0x09, 0x0E)]))
#: Words are runs of ASCII letters, digits and any other script's characters.
ALPHANUMERIC = byte_table(bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Groups of rows as (first row, bytes, row bounds); a null text has no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        yield row, data[offsets[row]: offsets[stop]], offsets[row: stop + 1] - offsets[row]
        row = stop


def word_places(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of all words, and the first word of each row.

    ``data`` must be in lower case.  The third array has one entry more than
    there are rows.
    """
    word = np.zeros(len(data) + 2, dtype=bool)
    word[1:-1] = inside[data]
    first = word[1:-1] & ~word[:-2]
    last = word[1:-1] & ~word[2:]
    edges = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
    first[edges] = word[1:-1][edges]
    last[edges - 1] = word[1:-1][edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds)


def lower(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z in lower case."""
    return _LOWER[data]


def hash_words(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z in lower case, and the first word of each row.

    The second array has one entry more than there are rows.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    low = lower(data)
    starts, ends, firsts = word_places(low, bounds, inside)
    hashes = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        stop = max(at + 1, int(np.searchsorted(ends, starts[at] + SLICE_BYTES, side="right")))
        origin, end = int(starts[at]), int(ends[stop - 1])
        up, down = _TABLES.get(end - origin + 1)
        sums = np.zeros(end - origin + 1, dtype=np.uint64)
        np.cumsum((low[origin:end].astype(np.uint64) + np.uint64(1)) * up[: end - origin], out=sums[1:])
        s, e = starts[at:stop] - origin, ends[at:stop] - origin
        hashes[at:stop] = mix((sums[e] - sums[s]) * down[s])
        at = stop
    return hashes, firsts


def hash_phrase(text: str, inside: np.ndarray) -> np.ndarray:
    """The word hashes of one short text."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    return hash_words(data, np.array([0, len(data)]), inside)[0]


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct hashes of its runs of ``width`` words) for each row.

    A text with fewer words has its whole word sequence as its one shingle;
    a text without words, or null, has none.
    """
    for row, data, bounds in text_slices(column):
        words, first = hash_words(data, bounds, SPACED)
        n = max(0, len(words) - width + 1)
        runs = words[:n].copy()
        for k in range(1, width):
            runs = runs * _FOLD + words[k: k + n]
        runs = mix(runs)
        for i in range(len(bounds) - 1):
            a, b = int(first[i]), int(first[i + 1])
            if b - a >= width:
                yield row + i, np.unique(runs[a: b - width + 1])
            elif b > a:
                whole = np.full(1, b - a, dtype=np.uint64)
                for w in words[a:b]:
                    whole = whole * _FOLD + w
                yield row + i, mix(whole)
            else:
                yield row + i, np.zeros(0, np.uint64)
