"""Words of Arrow text columns as 64-bit hashes, computed with numpy.

A word is a maximal run of bytes of one class; bytes of class 0 separate
words.  Whole columns are hashed at once, so the cost is a few array passes
per byte instead of one Python call per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"

#: Words are whatever stands between ASCII white space.
BY_SPACE = np.ones(256, np.uint8)
BY_SPACE[list(_SPACES)] = 0

#: Letters, digits and non-ASCII bytes form words; runs of punctuation are words of their own.
BY_KIND = np.full(256, 2, np.uint8)
BY_KIND[list(_SPACES)] = 0
BY_KIND[[b for b in range(256) if b >= 128 or chr(b).isalnum()]] = 1

AS_IS = np.arange(256, dtype=np.uint8)
#: Maps A-Z to a-z and leaves all other bytes alone.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)

_BASE = 0x9E3779B97F4A7C15
_SPAN = 1 << 16


#: Texts whose words are held in memory at the same time.
TEXTS_AT_ONCE = 512


def slices(rows: pa.Array | pa.RecordBatch) -> Iterator:
    """Parts of an array or batch that bound how many words are held at once; at least one part."""
    for at in range(0, max(1, len(rows)), TEXTS_AT_ONCE):
        yield rows.slice(at, TEXTS_AT_ONCE)


def in_slices(function: Callable[..., pa.Array]) -> Callable[..., pa.Array]:
    """Let a function of Arrow columns work on one slice after the other."""
    @wraps(function)
    def sliced(*columns):
        return pa.concat_arrays([function(*part) for part in zip(*map(slices, columns), strict=True)])
    return sliced


class Words(NamedTuple):
    """Byte range and hash of each word, of its first ``head`` bytes too where asked for.

    ``first`` has the number of each row's first word, then the number of words.
    """

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray
    head: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, for ``n`` positions."""
    if n > _SPAN + 1:
        return _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)
    if not _tables:
        _tables[0] = _powers(_BASE, _SPAN + 1), _powers(pow(_BASE, -1, 1 << 64), _SPAN + 1)
    return _tables[0]


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and each row's offset; null reads as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8) if column.buffers()[2] else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def hash_words(column: pa.Array, kinds: np.ndarray = BY_SPACE, letters: np.ndarray = AS_IS,
               head: int = 0) -> Words:
    """Hash every word of every row after mapping its bytes through ``letters``."""
    data, offsets = text_buffers(column)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64),
                     np.zeros(0, np.uint64))
    kind = kinds[data]
    edge = np.empty(len(data) + 1, bool)  # a word may begin or end before this byte
    edge[0] = edge[-1] = True
    np.not_equal(kind[1:], kind[:-1], out=edge[1:-1])
    edge[offsets] = True
    start = np.flatnonzero(edge[:-1] & (kind > 0))
    end = np.flatnonzero(edge[1:] & (kind > 0)) + 1
    hashes, heads = np.empty(len(start), np.uint64), np.empty(len(start) * bool(head), np.uint64)
    at = 0
    while at < len(start):
        upto = max(at + 1, int(np.searchsorted(end, start[at] + _SPAN, "right")))
        low, high = start[at], end[upto - 1]
        power, inverse = _power_tables(int(high - low) + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((letters[data[low:high]].astype(np.uint64) + np.uint64(1)) * power[:high - low], out=sums[1:])
        a, b = start[at:upto] - low, end[at:upto] - low
        hashes[at:upto] = (sums[b] - sums[a]) * inverse[a]
        if head:
            heads[at:upto] = (sums[np.minimum(b, a + head)] - sums[a]) * inverse[a]
        at = upto
    return Words(start, end, mix(hashes), np.searchsorted(start, offsets), mix(heads ^ np.uint64(head)))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; runs may cross rows."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + hashes[k:k + n]
    return mix(out)


def row_of(first: np.ndarray) -> np.ndarray:
    """Row number of each word."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def sum_by_row(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the values of each row's words; 0 for rows without words."""
    sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return sums[first[1:]] - sums[first[:-1]]
