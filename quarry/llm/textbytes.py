"""Vectorised work on the UTF-8 bytes of whole Arrow text columns.

Inside a task, a batch of texts is one byte buffer with row offsets. Words,
word hashes and shingle hashes of all rows come out of a few numpy passes over
that buffer, without a Python object for each text or word.

A word is a maximal run of bytes other than space and \\t\\n\\v\\f\\r, with A-Z
read as a-z. Hashes are 64 bits: a rolling polynomial over the bytes, mixed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes worked on at a time; a longer single text is taken whole.
BLOCK_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BLANK = np.zeros(256, bool)
BLANK[[32, *range(9, 14)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole word (a one-to-one map)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))
_LETTER = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)[LOWER]
_powers = {"n": 0}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the polynomial's base and of its inverse."""
    if _powers["n"] < n:
        size = max(n, BLOCK_BYTES + 1)
        tables = []
        for base in (_STEP, _BACK):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            tables.append(np.multiply.accumulate(factors))
        if size > 4 * BLOCK_BYTES:
            return tables[0], tables[1]
        _powers.update(n=size, tables=tables)
    return _powers["tables"][0], _powers["tables"][1]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text column's bytes and row offsets; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut rows into runs [first, last) of at most `limit` bytes, or one longer row."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


class Words:
    """The words of some texts: byte ranges, 64-bit hashes and each text's share of them."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~BLANK[data]
        here, before = inside[1:-1], inside[:-2].copy()
        after = inside[2:].copy()
        edges = offsets[:-1][np.diff(offsets) > 0]
        before[edges] = False
        after[edges[1:] - 1] = False
        self.start = np.flatnonzero(here & ~before)
        self.end = np.flatnonzero(here & ~after) + 1
        self.of_row = np.searchsorted(self.start, offsets)
        power, back = _power_tables(len(data) + 1)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_LETTER[data] * power[:len(data)], out=total[1:])
        self.hash = mix((total[self.end] - total[self.start]) * back[self.start] + (self.end - self.start).astype(np.uint64))

    def counts(self) -> np.ndarray:
        return np.diff(self.of_row)


def shingles(hashes: np.ndarray, of_row: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `width` words inside a row, with row offsets.

    A row of fewer words (but at least one) has its whole word sequence as its one shingle.
    """
    counts = np.diff(of_row)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    offsets = np.concatenate(([0], np.cumsum(runs)))
    first = np.repeat(of_row[:-1] - offsets[:-1], runs) + np.arange(offsets[-1])
    length = np.repeat(np.minimum(counts, width), runs)
    out = length.astype(np.uint64)
    for k in range(width):
        present = k < length
        word = hashes[np.minimum(first + k, max(len(hashes) - 1, 0))] if len(hashes) else hashes
        out = np.where(present, mix(out * _STEP + word), out)
    return out, offsets
