"""Which windows of a text may occur in other texts, found from a sample of their parts.

Of all runs of ``gram`` symbols inside a window of ``length``, the one with the least hash
is the window's anchor. Equal windows have equal anchors, and neighbouring windows mostly
share theirs, so a few percent of all runs are sent through the exchange to find windows
without any equal in other texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vigilqc.llm import exchange
from vigilqc.llm.hashing import PrefixHash, mixed


def leftmost_least(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each ``width`` consecutive hashes, where the least high half is; the first of equals."""
    best = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width and len(best):
        step = min(span, width - span)
        best = np.minimum(best[:-step], best[step:])
        span += step
    return (best & np.uint64(0xFFFFFFFF)).astype(np.int64)


class Windows:
    """The windows of ``length`` symbols inside each text: start, text number and anchor."""

    def __init__(self, codes: np.ndarray, first: np.ndarray, usable: np.ndarray, length: int, gram: int) -> None:
        self.hash = PrefixHash(codes)
        count = max(0, len(codes) - length + 1)
        self.grams = mixed(self.hash.every(gram))
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))[:count]
        fits = (np.arange(count) + length <= first[1:][owner]) & usable[owner]
        self.start = np.flatnonzero(fits)
        self.owner = owner[self.start]
        self.anchor = leftmost_least(self.grams, length - gram + 1)[self.start] if count else self.start

    def keys(self) -> np.ndarray:
        return self.grams[self.anchor]

    def only(self, chosen: np.ndarray) -> None:
        self.start, self.owner, self.anchor = self.start[chosen], self.owner[chosen], self.anchor[chosen]


def anchor_table(chunk: int, blocks, buckets: int, segments=None) -> pa.Table:
    """A chunk's distinct anchors: twice the number of different segments, plus 1 if several texts have it.

    ``segments`` gives a hash for each run of windows with one anchor; without it, all count as one.
    """
    keys, owners, parts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for number, windows in enumerate(blocks):
        new = np.concatenate([[True], (windows.anchor[1:] != windows.anchor[:-1]) | (windows.owner[1:] != windows.owner[:-1])])[:len(windows.anchor)]
        keys.append(windows.keys()[new])
        owners.append(windows.owner[new] + (number << 32))
        parts.append(segments(windows) if segments else np.zeros(len(keys[-1]), np.uint64))
    keys, owners, parts = np.concatenate(keys), np.concatenate(owners), np.concatenate(parts)
    parts = parts[np.lexsort((parts, keys))]
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    last = np.append(first[1:], len(keys)) - 1 if len(first) else first
    different = np.concatenate([[True], parts[1:] != parts[:-1]])[:len(parts)]
    different[first] = True
    count = np.add.reduceat(different.astype(np.int64), first) if len(first) else first
    return exchange.by_bucket(chunk, keys[first], (2 * np.minimum(count, 32767) + (owners[first] != owners[last])).astype("<u2"), buckets)


def shared_anchors(sent: DataFrame, frequent: int = 1 << 62) -> DataFrame:
    """Answers each chunk with those of its anchors that occur in several texts.

    The answer is 2 for anchors with more than ``frequent`` segments, 1 for others.
    """

    def several(group: np.ndarray, _: np.ndarray, counts: np.ndarray):
        often = np.flatnonzero((np.bincount(group) + np.bincount(group, weights=counts & 1))[group] > 1)
        segments = np.bincount(group, weights=counts >> 1)[group[often]]
        return often, (1 + (segments > frequent)).astype("u1")

    return exchange.answered(sent, "<u2", several)


def keep_shared(windows: Windows, known: np.ndarray, buckets: int) -> None:
    """Leaves the windows whose anchors are among the shared ones."""
    keys = exchange.short(windows.keys(), buckets)
    windows.only(exchange.looked_up(keys, known, np.ones(len(known), "u1"), 0) > 0)
