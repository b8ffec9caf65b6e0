"""Vectorised words and word hashes over Arrow text columns.

A word is a run of characters other than space and ``\\x09``-``\\x0D``.  All of
these separators are single bytes in UTF-8, so words are found and hashed on
the raw bytes of an Arrow column, without making Python strings.

Hashes are 64-bit polynomials over randomised byte values, followed by a
mixing step.  Equal words always have equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; one longer text is handled on its own.
CHUNK_BYTES = 1 << 20

SEPARATORS = b"\x20\x09\x0a\x0b\x0c\x0d"
_IS_SEPARATOR = np.zeros(256, dtype=bool)
_IS_SEPARATOR[list(SEPARATORS)] = True

_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_MASK = (1 << 64) - 1


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection for each seed)."""
    x = x + np.uint64((seed * 0xA0761D6478BD642F + 0x9E3779B97F4A7C15) & _MASK)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(256, dtype=np.uint64), 1)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n (kept, and grown on demand)."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        factors = np.full(max(n, CHUNK_BYTES + 1), np.uint64(base))
        factors[0] = 1
        table = np.cumprod(factors, dtype=np.uint64)
        if len(table) > 4 * CHUNK_BYTES:  # one very long text: don't keep
            return table
        _powers[base] = table
    return table


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Position-independent hash of ``values[start:end]`` for each range."""
    n = len(values)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values * _power_table(base, n)[:n], dtype=np.uint64, out=sums[1:])
    inverse = _power_table(pow(base, -1, 1 << 64), n + 1)
    return mix((sums[ends] - sums[starts]) * inverse[starts])


class Words(NamedTuple):
    """Words of consecutive texts: row i owns words ``first[i]:first[i + 1]``."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray


def text_chunks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of at most ``CHUNK_BYTES`` bytes.

    Yields ``(first row, end row, bytes, offsets)``; a null text is empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", dtype=np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def find_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> Words:
    """All words of the texts, with hashes; ``fold_case`` lower-cases A-Z."""
    inside = ~_IS_SEPARATOR[data]
    n = len(data)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[offsets < n]
    begins[edges] = inside[edges]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    last = offsets[offsets > 0] - 1
    stops[last] = inside[last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    values = (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data]
    return Words(
        data, offsets, starts, ends, np.searchsorted(starts, offsets), _range_hashes(values, starts, ends, _BASE)
    )


def window_hashes(hashes: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Hash of each run of ``size`` consecutive word hashes, over all texts.

    Entry i covers words i to i + size - 1; callers skip those that cross into
    the next text.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    starts = np.arange(n)
    return _range_hashes(mix(hashes, seed + 2), starts, starts + size, _WORD_BASE)


def sequence_hash(hashes: np.ndarray, seed: int = 0) -> np.uint64:
    """Hash of one whole sequence of word hashes."""
    return _range_hashes(mix(hashes, seed + 2), np.array([0]), np.array([len(hashes)]), _WORD_BASE)[0]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each span ``data[start:end]``."""
    return _range_hashes(_BYTE_VALUES[data], starts, ends, _BASE)
