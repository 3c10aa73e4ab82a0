"""Vectorised word splitting and hashing of Arrow text columns.

Words are maximal runs of bytes other than the ASCII blanks (space, tab, line
feed, vertical tab, form feed, carriage return).  All work is NumPy over the
column's own UTF-8 buffer, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20
HASH_BYTES = 1 << 18  # hashed at once, so that the arrays stay in the processor's cache
POLYNOMIAL_BYTES = 256  # polynomials modulo 2^64 confuse certain patterns of 1,024 bytes and more, so long words get a digest

_random = np.random.Generator(np.random.PCG64(20240607))
_BYTE_VALUE = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C13
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_NGRAM_FACTOR = _random.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
SIGN = np.zeros(256, bool)
SIGN[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_AS_IS = np.arange(256, dtype=np.uint8)
_LOWER = _AS_IS.copy()
_LOWER[65:91] += 32


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    have = 1
    while have < n:
        step = np.uint64(pow(base, have, 1 << 64))
        take = min(have, n - have)
        out[have : have + take] = out[:take] * step
        have += take
    return out


_tables: list[np.ndarray] = []


def _power_tables(n: int) -> list[np.ndarray]:
    if not _tables or len(_tables[0]) < n:
        size = max(n, HASH_BYTES + 1)
        _tables[:] = [_powers(_BASE, size), _powers(_BASE_INVERSE, size)]
    return _tables


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit values, so that every bit depends on all."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class Words(NamedTuple):
    """Words of a text column: document ``d`` has words ``first[d]:first[d + 1]``."""

    data: np.ndarray  # UTF-8 bytes of all texts
    starts: np.ndarray  # byte position of each word in ``data``
    ends: np.ndarray
    hashes: np.ndarray  # unsigned 64-bit hash of each word
    first: np.ndarray


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose texts take about ``limit`` bytes (one row at least)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        row = 0
        while row < batch.num_rows:
            before = total[row - 1] if row else 0
            end = max(row + 1, int(np.searchsorted(total, before + limit, "right")))
            yield batch.slice(row, end - row)
            row = end


def _without_tails(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split ASCII signs that follow a word's last letter off as a word of their own."""
    core = np.maximum.accumulate(np.where(SIGN[data], -1, np.arange(len(data))))[ends - 1] + 1
    cut = core[(core > starts) & (core < ends) & _LETTER[data[core - 1]]]
    return np.sort(np.concatenate([starts, cut])), np.sort(np.concatenate([ends, cut]))


def find_words(texts: pa.Array, lower: bool = False, tails: bool = True) -> Words:
    """Split and hash all words. A null text has no words.

    ``lower`` first maps A-Z to a-z.  Without ``tails``, signs at the end of a
    word are words of their own.
    """
    column = pc.fill_null(texts, "").cast(pa.large_binary())
    if column.offset:
        column = pa.concat_arrays([column])
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw else np.zeros(0, np.uint8)
    data = data[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(0, np.uint64), np.zeros(len(column) + 1, np.int64))

    blank = _BLANK[data]
    bounds = offsets[offsets < len(data)]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = blank[:-1]
    edge[bounds] = True
    starts = np.flatnonzero(~blank & edge[:-1])
    edge[1:-1] = blank[1:]
    edge[bounds] = True
    ends = np.flatnonzero(~blank & edge[1:]) + 1
    if not tails:
        starts, ends = _without_tails(data, starts, ends)

    # A word's hash is a polynomial over its bytes: a difference of prefix sums, moved to position 0.
    hashes = np.empty(len(starts), np.uint64)
    value = _BYTE_VALUE[_LOWER] if lower else _BYTE_VALUE
    word = 0
    while word < len(starts):
        left = starts[word]
        stop = max(word + 1, int(np.searchsorted(ends, left + HASH_BYTES, "right")))
        span = data[left : ends[stop - 1]]
        power, inverse = _power_tables(len(span) + 1)
        sums = np.zeros(len(span) + 1, np.uint64)
        np.cumsum(value[span] * power[: len(span)], out=sums[1:])
        at = starts[word:stop] - left
        hashes[word:stop] = (sums[ends[word:stop] - left] - sums[at]) * inverse[at]
        word = stop
    hashes = mix(hashes)
    for word in np.flatnonzero(ends - starts > POLYNOMIAL_BYTES).tolist():
        span = data[starts[word] : ends[word]]
        hashes[word] = int.from_bytes(blake2b((_LOWER[span] if lower else span).tobytes(), digest_size=8).digest(), "little")
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets).astype(np.int64))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive words; empty if there are fewer."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out += hashes[i : i + count] * _NGRAM_FACTOR[i % 64]
    return mix(out)


def range_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the word sequence ``starts[i]:ends[i]``, for ranges of any length; it doesn't depend on the place."""
    power, inverse = _power_tables(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * power[: len(hashes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
