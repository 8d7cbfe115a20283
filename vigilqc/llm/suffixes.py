"""Sorting suffixes by comparing prefix hashes.

The common extension of two suffixes is found by binary search over polynomial hashes, so
a comparison takes a logarithmic number of steps. Groups are merge-sorted side by side:
in each round every suffix finds its rank in the neighbouring sorted run.
"""

from __future__ import annotations

import numpy as np

from vigilqc.llm.hashing import PrefixHash


class Suffixes:
    """Suffixes of ``data``, compared by their first ``length`` bytes."""

    def __init__(self, data: np.ndarray, hashes: PrefixHash, length: int) -> None:
        self.data, self.hashes, self.length = np.append(data, np.uint8(0)), hashes, length

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many of the first ``length`` bytes agree, by hash."""
        agreed = np.zeros(len(a), np.int64)
        for step in (1 << i for i in reversed(range(self.length.bit_length()))):
            more = agreed + step <= self.length
            size = np.where(more, step, 0)
            x, y = a + agreed, b + agreed
            agreed += np.where(more & (self.hashes.run(x, x + size) == self.hashes.run(y, y + size)), step, 0)
        return agreed

    def compared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """-1, 0 or 1 for each pair, as the first suffix is smaller, equal or larger."""
        n = self.common(a, b)
        x, y = self.data[np.minimum(a + n, len(self.data) - 1)], self.data[np.minimum(b + n, len(self.data) - 1)]
        return np.where(n >= self.length, 0, np.where(x < y, -1, 1))

    def ordered(self, start: np.ndarray, group: np.ndarray) -> np.ndarray:
        """The order that sorts ``start`` within each group; equal groups stand together."""
        order = np.arange(len(start))
        first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])[:len(group)])
        sizes = np.diff(np.append(first, len(group)))
        base, size = np.repeat(first, sizes), np.repeat(sizes, sizes)
        run = 1
        while run < size.max(initial=0):
            at = np.flatnonzero(size > run)
            place = at - base[at]
            other = (place // run ^ 1) * run
            low = np.minimum(other, size[at])
            high = np.minimum(other + run, size[at])
            begin, right = low.copy(), place // run % 2 == 1
            own = start[order[at]]
            while len(active := np.flatnonzero(low < high)):
                middle = (low[active] + high[active]) // 2
                sign = self.compared(start[order[base[at[active]] + middle]], own[active])
                before = (sign < 0) | ((sign == 0) & right[active])
                low[active] = np.where(before, middle + 1, low[active])
                high[active] = np.where(before, high[active], middle)
            moved = base[at] + place // (2 * run) * 2 * run + place % run + (low - begin)
            order[moved] = order[at].copy()
            run *= 2
        return order

    def classes(self, start: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sorted order and a number for each place in it, the same for equal suffixes.

        Suffixes whose hashes agree are compared byte by byte before they count as equal.
        """
        order = self.ordered(start, group)
        a, b, g = start[order][:-1], start[order][1:], group[order]
        same = (g[:-1] == g[1:]) & (self.common(a, b) >= self.length)
        pairs = np.flatnonzero(same)
        for i in range(self.length):
            pairs = pairs[self.data[a[pairs] + i] == self.data[b[pairs] + i]]
        equal = np.zeros(max(0, len(start) - 1), bool)
        equal[pairs] = True
        return order, np.cumsum(np.concatenate([[True], ~equal])[:len(start)]) - 1
