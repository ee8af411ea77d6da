"""Trees as balanced parentheses, with the least excess of ever larger blocks.

Every node is an opening parenthesis with a closing one behind its subtree. The excess is the
number of open ones at a place. All queries take arrays and work on all their places at once.
"""

from __future__ import annotations

import numpy as np


class RangeMinimum:
    """Least values of blocks of 1, 2, 4, ... neighbours."""

    def __init__(self, values: np.ndarray):
        self._most = np.iinfo(values.dtype).max
        self._blocks = [values]
        while len(self._blocks[-1]) > 1:
            below = self._blocks[-1]
            if len(below) % 2:
                self._blocks[-1] = below = np.append(below, self._most)
            self._blocks.append(np.minimum(below[::2], below[1::2]))

    def least(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The least value of each range from ``first`` up to, without, ``end``."""
        first, end = first.copy(), end.copy()
        out = np.full(len(first), self._most)
        for blocks in self._blocks:
            for edge, step in ((first, 0), (end, -1)):
                alone = np.flatnonzero((first < end) & (edge % 2 == 1))  # its neighbour is not in the range
                out[alone] = np.minimum(out[alone], blocks[edge[alone] + step])
                edge[alone] += 1 + 2 * step
            first //= 2
            end //= 2
        return out

    def next_below(self, first: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The first place from ``first`` on whose value is under ``bound``; there must be one."""
        block, level = first.copy(), np.full(len(first), -1)
        for height, blocks in enumerate(self._blocks):
            searching = np.flatnonzero(level < 0)
            here = block[searching]
            hit = blocks[np.minimum(here, len(blocks) - 1)] < bound[searching]
            hit &= (here % 2 == 1) | (height == len(self._blocks) - 1)
            level[searching[hit]] = height
            block[searching[~hit]] = (here[~hit] + 1) // 2
        for height in range(len(self._blocks) - 1, 0, -1):
            inside = np.flatnonzero(level >= height)
            left = block[inside] * 2
            block[inside] = left + (self._blocks[height - 1][left] >= bound[inside])
        return block


class Tree:
    """The nodes of a balanced sequence, numbered in the order in which they open."""

    def __init__(self, opens: np.ndarray):
        excess = np.cumsum(np.where(opens, 1, -1))
        at = np.flatnonzero(opens)
        closes = RangeMinimum(excess).next_below(at + 1, excess[at])
        self.depth = excess[at] - 1
        self.end = np.arange(len(at)) + (closes - at + 1) // 2  #: the node after the subtree
        self.is_leaf = ~opens[at + 1]
        # Among the nodes one level up, the parent is the last that opened before.
        rank = self.depth * len(at) + np.arange(len(at))
        ranks = np.sort(rank)
        self.parent = ranks[np.searchsorted(ranks, rank - len(at)) - 1] % len(at)
        self.parent[0] = -1

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """For each node, the sum over its subtree, from running totals."""
        totals = np.concatenate([[0], np.cumsum(values)])
        return totals[self.end] - totals[:-1]
