"""Vectorised hashing of words and windows over Arrow text batches.

Texts are never turned into Python strings: a batch's UTF-8 bytes are sliced
into chunks of a few megabytes, and every step below is one numpy pass over a
chunk.  Hashes are polynomial prefix hashes modulo 2**64 (Rabin-Karp) over
scrambled element codes, so the hash of any stretch costs two lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 5
CHUNK_BYTES = 2 << 20


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so distinct values stay distinct)."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(31)
    return x


BYTE_CODES = scramble(np.arange(1, 257, dtype=np.uint64))

_space = np.zeros(256, dtype=bool)
_space[[9, 10, 11, 12, 13, 32]] = True
SPACES = _space
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i < size."""
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(size, base & 0xFFFFFFFFFFFFFFFF, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


class PrefixHash:
    """Hashes of arbitrary stretches [start, end) of a code sequence."""

    def __init__(self, codes: np.ndarray):
        size = 1 << max(16, int(len(codes) + 1).bit_length())
        power, self._inverse = _powers(size)
        self._sum = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * power[: len(codes)], out=self._sum[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self._sum[end] - self._sum[start]) * self._inverse[start]

    def windows(self, length: int) -> np.ndarray:
        """The hash of the window of ``length`` elements starting at every position that has one."""
        n = len(self._sum) - length
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        return scramble((self._sum[length:] - self._sum[:n]) * self._inverse[:n])


@dataclass
class Chunk:
    """Some rows of a batch: ``data`` holds their bytes, row r is data[bounds[r]:bounds[r + 1]]."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Slices of a text column of about ``limit`` bytes; NULL reads as empty, a longer text stands alone."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Chunk(first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


@dataclass
class Words:
    """Words of a chunk: byte stretches, and the first word of every row in ``bounds``."""

    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split_words(chunk: Chunk, separators: np.ndarray = SPACES) -> Words:
    """Maximal runs of bytes that are no separators; words never cross rows."""
    n = len(chunk.data)
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = ~separators[chunk.data]
    edge = np.zeros(n + 1, dtype=bool)
    edge[chunk.bounds] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return Words(start, end, np.searchsorted(start, chunk.bounds))


def word_hashes(data: np.ndarray, words: Words, fold: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of every word, of its bytes mapped through ``fold`` when given."""
    codes = BYTE_CODES[fold[data] if fold is not None else data]
    return scramble(PrefixHash(codes).of(words.start, words.end) + (words.end - words.start).astype(np.uint64))
