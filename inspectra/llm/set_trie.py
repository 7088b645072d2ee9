"""A prefix tree over ordered sets that finds all sets similar to a given one."""

from __future__ import annotations

import numpy as np

# Elements of one node at most; longer shared runs become chains of nodes, so that
# a search can leave a long run early.
NODE_ELEMENTS = 48


def required_overlap(a: int, b: int | np.ndarray, percent: int) -> int | np.ndarray:
    """Least intersection of sets of ``a`` and ``b`` elements with that Jaccard similarity.

    100 * i >= percent * (a + b - i), solved for i in whole numbers.
    """
    return -((-percent * (a + b)) // (100 + percent))


def _ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The whole numbers of several ranges, one after the other."""
    n = high - low
    return np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())


class SetTrie:
    """Sets of whole numbers, each in ascending order, with shared beginnings stored once.

    ``sizes`` are the sets' full sizes; elements that no other set has may be
    left out of the sets but count there.  Nodes are rows of arrays, the
    children of a node next to each other, so that a search handles all nodes
    of a level at once.
    """

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray) -> None:
        self.sizes = np.asarray(sizes, np.int64)
        lengths = np.array([len(s) for s in sets], np.int64)
        values, dense = np.unique(np.concatenate(sets), return_inverse=True)
        offset = np.concatenate([[0], np.cumsum(lengths)])
        self.sets = [dense[offset[i] : offset[i + 1]] for i in range(len(sets))]
        self.elements = dense
        self.marked = np.zeros(len(values), np.int64)
        order = sorted(range(len(sets)), key=lambda i: self.sets[i].astype(">i8").tobytes())
        self.order = np.array(order, np.int64)
        self.searched = np.ones(len(sets), bool)
        self.home = np.zeros(len(sets), np.int64)
        # Node: parent, first and last element (as places in ``elements``), sets
        # that end here and child nodes (both as ranges), sets below, least size.
        nodes = [[-1, 0, 0, 0, 0, 0, 0, len(sets), int(self.sizes.min())]]
        todo = [(0, len(sets), 0)]
        for number, (low, high, depth) in enumerate(todo):
            node = nodes[number]
            node[3] = low
            while low < high and lengths[order[low]] == depth:
                self.home[order[low]] = number
                low += 1
            node[4], node[5] = low, len(nodes)
            while low < high:
                first, to = self.sets[order[low]], low + 1
                while to < high and self.sets[order[to]][depth] == first[depth]:
                    to += 1
                last = self.sets[order[to - 1]]
                n = min(len(first), len(last), depth + NODE_ELEMENTS)
                differ = np.flatnonzero(first[depth:n] != last[depth:n])
                shared = depth + int(differ[0]) if len(differ) else n
                at = offset[order[low]]
                least = int(self.sizes[order[low:to]].min())
                nodes.append([number, at + depth, at + shared, 0, 0, 0, 0, to - low, least])
                todo.append((low, to, shared))
                low = to
            node[6] = len(nodes)
        columns = np.array(nodes, np.int64).T.copy()
        self.parent = columns[0].tolist()
        _, self.low, self.high, self.end_low, self.end_high, self.child_low, self.child_high, self.living, self.least = columns

    def drop(self, member: int) -> None:
        """Leave this set out of later searches."""
        self.searched[member] = False
        node = int(self.home[member])
        while node >= 0:
            self.living[node] -= 1
            node = self.parent[node]

    def similar(self, member: int, percent: int) -> np.ndarray:
        """The sets still searched whose Jaccard similarity to set ``member`` reaches ``percent``.

        Walks down the tree level by level with the overlap so far, which all
        sets below a node share, and leaves a subtree as soon as the elements
        left of the probe cannot reach the overlap its smallest set would need.
        """
        probe, size = self.sets[member], int(self.sizes[member])
        self.marked[probe] = 1
        nodes, overlap = np.zeros(1, np.int64), np.zeros(1, np.int64)
        left = np.full(1, len(probe))
        found = []
        while len(nodes):
            able = overlap + left >= required_overlap(size, self.least[nodes], percent)
            nodes, overlap = nodes[able], overlap[able]
            ends = self.end_high[nodes] - self.end_low[nodes]
            if ends.any():
                sets = self.order[_ranges(self.end_low[nodes], self.end_high[nodes])]
                enough = np.repeat(overlap, ends) >= required_overlap(size, self.sizes[sets], percent)
                found.append(sets[enough & self.searched[sets]])
            overlap = np.repeat(overlap, self.child_high[nodes] - self.child_low[nodes])
            nodes = _ranges(self.child_low[nodes], self.child_high[nodes])
            living = self.living[nodes] > 0
            nodes, overlap = nodes[living], overlap[living]
            if len(nodes):
                low, high = self.low[nodes], self.high[nodes]
                hits = self.marked[self.elements[_ranges(low, high)]]
                overlap += np.add.reduceat(hits, np.cumsum(high - low) - (high - low))
                left = len(probe) - np.searchsorted(probe, self.elements[high - 1], "right")
        self.marked[probe] = 0
        return np.concatenate(found) if found else np.empty(0, np.int64)


def link_sets(sets: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each set the least index it is connected with through similar sets.

    Breadth-first: a set found once is no longer searched for, only searched
    with, so a large group of near copies costs about one walk for each member.
    """
    trie = SetTrie(sets, sizes)
    root = np.arange(len(sets))
    for first in range(len(sets)):
        if not trie.searched[first]:
            continue
        trie.drop(first)
        queue = [first]
        while queue:
            for found in trie.similar(queue.pop(), percent).tolist():
                trie.drop(found)
                root[found] = first
                queue.append(found)
    return root
