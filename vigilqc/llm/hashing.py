"""Vectorised hashes of words and runs of words or bytes over whole batches of texts."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15 | 1
#: Space, tab, line feed, vertical tab, form feed and carriage return separate words.
SEPARATOR = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
BYTE_CODES = np.random.default_rng(20240101).integers(1, 2**64, 256, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(BASE, -1, 2**64)
    return tuple(np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size, b, np.uint64)]), dtype=np.uint64) for b in (BASE, inverse))


class PrefixHash:
    """Polynomial prefix hashes of a sequence: the hash of any run in constant time."""

    def __init__(self, codes: np.ndarray) -> None:
        power, self.inverse = _powers(1 << max(10, int(len(codes)).bit_length()))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * power[:len(codes)], dtype=np.uint64)])

    def run(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.inverse[start]

    def every(self, size: int) -> np.ndarray:
        """The hashes of all runs of ``size``, in order."""
        count = max(0, len(self.sums) - size)
        return (self.sums[size:] - self.sums[:count]) * self.inverse[:count]


class Words:
    """The words of a batch of texts: byte positions, hashes, and where each text's words begin."""

    def __init__(self, texts: pa.Array, lower: bool = False) -> None:
        self.data, self.offsets = text_bytes(texts)
        data = LOWER[self.data] if lower else self.data
        solid = np.concatenate([~SEPARATOR[data], [False]])
        border = np.zeros(len(data) + 1, bool)
        border[self.offsets] = True
        before = np.concatenate([[False], solid[:-1]])
        self.starts = np.flatnonzero(solid & (~before | border))
        self.ends = np.flatnonzero(before & (~solid | border))
        self.first = np.searchsorted(self.starts, self.offsets)
        self.hashes = mixed(PrefixHash(BYTE_CODES[data]).run(self.starts, self.ends) + (self.ends - self.starts).astype(np.uint64))

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start words and hashes of all runs of ``size`` words that stay inside one text."""
        at = np.arange(max(0, len(self.starts) - size + 1))
        stop = np.repeat(self.first[1:], np.diff(self.first))
        at = at[at + size <= stop[:len(at)]]
        return at, mixed(PrefixHash(self.hashes).run(at, at + size))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and each text's offsets in them; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def in_blocks(texts: pa.ChunkedArray | pa.Array, most: int = 1 << 19) -> Iterator[tuple[int, pa.Array]]:
    """Slices of up to ``most`` bytes (one text at least), each with its first row's number."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = pa.concat_arrays(texts.chunks) if isinstance(texts, pa.ChunkedArray) else texts
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at, done = 0, 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(ends, done + most, side="right")))
        yield at, texts.slice(at, stop - at)
        at, done = stop, int(ends[stop - 1])
