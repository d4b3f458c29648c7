"""Split whole columns of text into words and hash them with NumPy.

Texts stay UTF-8 bytes in one flat array per chunk. A set of ASCII characters
separates words and every byte of a non-ASCII character belongs to a word, so
a 256-entry table decides each byte and no text is decoded.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Text taken at a time, in bytes. A longer single text is a chunk of its own.
CHUNK_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64; kept between calls up to the usual chunk size."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, CHUNK_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if size <= 2 * CHUNK_BYTES:
            _powers[base] = table
    return table[:size]


def byte_table(separators: str) -> np.ndarray:
    """True for each byte that belongs to a word, given the ASCII characters that separate words."""
    table = np.ones(256, dtype=bool)
    table[list(separators.encode("ascii"))] = False
    return table


#: Words as runs of anything but a space, a tab or a line break.
NON_SPACE = byte_table(" \t\n\x0b\x0c\r")
#: Words as runs of ASCII letters and digits and of all non-ASCII characters.
ALPHANUMERIC = byte_table("".join(chr(c) for c in range(128) if not chr(c).isalnum()))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class TextChunk(NamedTuple):
    """Some consecutive texts: rows first..first+len(offsets)-1 of their batch."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[TextChunk]:
    """The texts of a string column as byte arrays of about ``limit`` bytes; NULL is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        part = offsets[first : last + 1]
        yield TextChunk(first, data[part[0] : part[-1]], part - part[0])
        first = last


class Words(NamedTuple):
    """Words of a chunk in order: text number, byte range and hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    #: Words of text i are first[i]..first[i+1].
    first: np.ndarray


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, equal for equal bytes wherever they stand."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(data)), out=sums[1:])
    return mix((sums[end] - sums[start]) * _power_table(_BASE_INVERSE, len(data) + 1)[start])


def split_words(chunk: TextChunk, table: np.ndarray = NON_SPACE, lower: bool = False) -> Words:
    """The words of each text; ``lower`` turns A-Z into a-z before hashing."""
    data, offsets = chunk.data, chunk.offsets
    inside = table[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside
    after = np.zeros(len(data) + 1, dtype=bool)
    after[:-1] = inside
    before[offsets] = False
    after[offsets] = False
    start = np.flatnonzero(inside & ~before[:-1])
    end = np.flatnonzero(inside & ~after[1:]) + 1
    first = np.searchsorted(start, offsets)
    text = np.repeat(np.arange(chunk.rows), np.diff(first))
    return Words(text, start, end, range_hashes(_LOWER[data] if lower else data, start, end), first)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of all runs of ``size`` words that lie within one text."""
    count = len(words.hash) - size + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words.hash[k : k + count]
    at = np.flatnonzero(words.text[:count] == words.text[size - 1 :])
    return at, mix(total[at])


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` over each range offsets[i]..offsets[i+1]."""
    sums = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks the keys that occur more than once, and all but one of each group of equal keys."""
    order = np.argsort(keys)
    same = np.zeros(len(keys) + 1, dtype=bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    later = np.empty(len(keys), dtype=bool)
    later[order] = same[:-1]
    either = np.empty(len(keys), dtype=bool)
    either[order] = same[:-1] | same[1:]
    return either, later
