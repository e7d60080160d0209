"""A run-length grammar of an integer sequence, built by recompression.

Two rounds alternate. A block round replaces each stretch of one repeated symbol by
a new symbol for (symbol, repeats). A pair round splits the symbols into a left and
a right half and replaces each left symbol followed by a right one by a new symbol
for the pair. Equal passages shrink to equal symbols but for their edges, so two
suffixes can be compared in a few steps per round: upwards while they agree,
then down to the first position where they differ.
"""

from __future__ import annotations

import numpy as np


class Grammar:
    """The rounds' sequences, from the input (first) to all-distinct symbols (last).

    ``first[k]`` holds where each symbol of round ``k + 1`` begins in round ``k``,
    ``parent[k]`` the symbol that covers each position of round ``k``. The input must
    end in a symbol that occurs nowhere else.
    """

    def __init__(self, sequence: np.ndarray):
        self.symbols = [np.asarray(sequence, dtype=np.int64)]
        self.first: list[np.ndarray] = []
        self.parent: list[np.ndarray] = []
        self.is_block: list[bool] = []
        names = int(self.symbols[0].max()) + 1
        salt = 0
        while not self._all_distinct(names):
            names = self._block_round(names)
            names = self._pair_round(names, salt)
            salt += 1

    def _all_distinct(self, names: int) -> bool:
        used = np.zeros(names, dtype=bool)
        used[self.symbols[-1]] = True
        return np.count_nonzero(used) == len(self.symbols[-1])

    def _add(self, starts: np.ndarray, symbols: np.ndarray, is_block: bool) -> None:
        begins = np.flatnonzero(starts)
        self.parent.append((np.cumsum(starts) - 1).astype(np.int32))
        self.first.append(np.append(begins, len(starts)).astype(np.int32))
        self.symbols.append(symbols)
        self.is_block.append(is_block)

    def _block_round(self, names: int) -> int:
        s = self.symbols[-1]
        starts = np.append(True, s[1:] != s[:-1])
        if starts.all():
            return names
        begins = np.flatnonzero(starts)
        repeats = np.diff(np.append(begins, len(s)))
        out = s[begins]
        long = repeats > 1
        known, code = np.unique(out[long] * (len(s) + 1) + repeats[long], return_inverse=True)
        out[long] = names + code
        self._add(starts, out, True)
        return names + len(known)

    def _pair_round(self, names: int, salt: int) -> int:
        s = self.symbols[-1]
        # A fixed hash of the symbol picks its half; each round deals anew.
        factor = (0x9E3779B97F4A7C15 * (2 * salt + 1)) % (1 << 62) | 1
        half = (((s + 1) * factor) >> 40) & 1
        joined = np.flatnonzero((half[:-1] == 0) & (half[1:] == 1))
        if not len(joined):
            return names
        starts = np.ones(len(s), dtype=bool)
        starts[joined + 1] = False
        known, code = np.unique(s[joined] * names + s[joined + 1], return_inverse=True)
        out = s.copy()
        out[joined] = names + code
        self._add(starts, out[starts], False)
        return names + len(known)

    def _step(self, k: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How far equal symbols at ``a`` and ``b`` of round ``k`` go on together
        within the symbols that cover them."""
        if not self.is_block[k]:
            return np.ones(len(a), dtype=np.int64)
        first, parent = self.first[k], self.parent[k]
        return np.minimum(first[parent[a] + 1] - a, first[parent[b] + 1] - b)

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Length of the longest common extension to the right of each pair of
        different positions ``i`` and ``j``."""
        a, b = np.array(i, dtype=np.int64), np.array(j, dtype=np.int64)
        top = len(self.first)
        parted = np.full(len(a), top)
        rising = np.arange(len(a))
        for k in range(top):
            if not len(rising):
                break
            s, first, parent = self.symbols[k], self.first[k], self.parent[k]
            x, y = a[rising], b[rising]
            inside = (first[parent[x]] != x) | (first[parent[y]] != y)
            go = inside & (s[x] == s[y])
            step = self._step(k, x[go], y[go])
            x[go] += step
            y[go] += step
            ends = inside & ~go
            ends[go] = (first[parent[x[go]]] != x[go]) | (first[parent[y[go]]] != y[go])
            a[rising], b[rising] = np.where(ends, x, parent[x]), np.where(ends, y, parent[y])
            parted[rising[ends]] = k
            rising = rising[~ends]
        for k in range(top - 1, -1, -1):
            sinking = np.flatnonzero(parted > k)
            x, y = self.first[k][a[sinking]].astype(np.int64), self.first[k][b[sinking]].astype(np.int64)
            same = self.symbols[k][x] == self.symbols[k][y]
            step = self._step(k, x[same], y[same])
            x[same] += step
            y[same] += step
            a[sinking], b[sinking] = x, y
        return a - i
