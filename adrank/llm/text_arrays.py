"""Numpy views of Arrow text columns: words, hashes and n-gram hashes.

Text arrives in tasks as Arrow columns. These helpers work on the raw UTF-8
bytes of a slice of rows at once, so no Python object is made per word. A word
is a run of bytes other than tab, line feed, vertical tab, form feed, carriage
return and space; ``A``-``Z`` are lower-cased. All hashes are 64-bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Rows are processed in slices of about this many bytes; a longer row is a slice of its own.
SLICE_BYTES = 2_000_000

# The value of each byte in word hashes; 0 separates words.
LOWER = np.arange(1, 257, dtype=np.uint64)
LOWER[65:91] += np.uint64(32)
LOWER[[9, 10, 11, 12, 13, 32]] = 0
# The same with every ASCII character but letters and digits as a separator.
LETTERS = np.where([b >= 128 or chr(b).isalnum() for b in range(256)], LOWER, np.uint64(0))
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of an odd constant modulo 2**64."""
    global _powers
    if len(_powers) < n:
        factors = np.full(max(n, 1024), _PRIME)
        factors[0] = 1
        _powers = np.multiply.accumulate(factors)
    return _powers


def text_column(column: pa.Array) -> pa.Array:
    """The column as large strings, with null as the empty text."""
    column = column.cast(pa.large_string())
    return column.fill_null("") if column.null_count else column


def offsets_and_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row offsets (from 0) and the UTF-8 bytes of a :func:`text_column`."""
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] else np.zeros(0, dtype=np.uint8)
    return offsets - offsets[0], data[offsets[0] : offsets[-1]]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, rows) of consecutive slices of about ``limit`` bytes."""
    column = text_column(column)
    if not len(column):
        return
    offsets, _ = offsets_and_bytes(column)
    start = 0
    while start < len(column):
        stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        stop = min(max(stop, start + 1), len(column))
        yield start, column.slice(start, stop - start)
        start = stop


@dataclass
class Words:
    """Words of some rows: row ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words_of(column: pa.Array, values: np.ndarray = LOWER) -> Words:
    """Hashes and byte positions of the words of every row of a :func:`text_column`."""
    offsets, data = offsets_and_bytes(column)
    solid = (values != 0)[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = solid[heads]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.zeros(0, dtype=np.uint64), first, starts)
    spans = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, spans)
    terms = values[data[starts[0] :]] * powers(int(spans.max()))[place]
    return Words(mix(np.add.reduceat(terms, starts - starts[0])), first, starts)


def shingles_of(words: Words, width: int) -> list[np.ndarray]:
    """Per row, the sorted distinct hashes of its runs of ``width`` words.

    A row with fewer words has one run, all of its words; a row without words
    has none.
    """
    n, first = len(words.hashes), words.first
    weights = powers(width + 1)
    runs = np.zeros(max(n - width + 1, 0), dtype=np.uint64)
    for k in range(width):
        runs += words.hashes[k : k + len(runs)] * weights[k + 1]
    runs = mix(runs)
    out = []
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if end - begin >= width:
            own = np.sort(runs[begin : end - width + 1])
            keep = np.ones(len(own), dtype=bool)
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            out.append(own[keep])
        elif end > begin:
            short = (words.hashes[begin:end] * weights[1 : end - begin + 1]).sum(dtype=np.uint64)
            out.append(mix(np.array([short + np.uint64(end - begin)], dtype=np.uint64)))
        else:
            out.append(runs[:0])
    return out
