"""Periodic runs in a sequence, found from its Lyndon words under both orders."""

from __future__ import annotations

import numpy as np


def longest_lyndon_words(ranks: list[int]) -> list[int]:
    """The length of the longest Lyndon word that starts at each place.

    ``ranks`` are the sequence's values as numbers from 0 without gaps.  This is
    the first phase of a grouping suffix sorter: places are grouped by the
    beginning that they are known to have, at first one value.  From the
    greatest group down, each place of a group lengthens the beginning of the
    nearest earlier place that is in a lower group.  Places that grow by the
    same amount leave their group for a new one directly above it.  When its
    turn comes, a group's beginning is the longest Lyndon word of its places.
    """
    n = len(ranks)
    groups = max(ranks, default=-1) + 1
    members: list[list[int]] = [[] for _ in range(groups)]
    for place, rank in enumerate(ranks):
        members[rank].append(place)
    group = list(ranks)
    length = [1] * groups
    above, below = list(range(1, groups + 1)), list(range(-1, groups - 1))
    if groups:
        above[-1] = -1
    earlier = list(range(-1, n - 1))
    done = bytearray(n)
    lyndon = [0] * n

    at = groups - 1
    while at >= 0:
        own = [place for place in members[at] if group[place] == at]
        members[at] = []
        size = length[at]
        for place in own:
            done[place] = 1
        times: dict[int, int] = {}
        for place in own:
            lyndon[place] = size
            before = earlier[place]
            while before >= 0 and done[before]:
                before = earlier[before]
            earlier[place] = before
            if before >= 0:
                times[before] = times.get(before, 0) + 1
        grown: dict[tuple[int, int], list[int]] = {}
        for place, count in times.items():
            grown.setdefault((count, group[place]), []).append(place)
        # More repeats make a greater beginning, so they are put above their old group first.
        for count, old in sorted(grown, reverse=True):
            new, places = len(length), sorted(grown[count, old])
            length.append(length[old] + count * size)
            members.append(places)
            above.append(above[old])
            below.append(old)
            below[above[old]] = new
            above[old] = new
            for place in places:
                group[place] = new
        at = below[at]
    return lyndon


def _blocks(ranks: np.ndarray) -> list[np.ndarray]:
    """Names of all blocks of 1, 2, 4, ... values: equal blocks of a length have equal names."""
    names = [ranks.astype(np.int32)]
    size = 1
    while 2 * size <= len(ranks):
        low, high = names[-1][: len(ranks) - 2 * size + 1], names[-1][size:]
        both = low.astype(np.int64) * (int(names[-1].max()) + 1) + high[: len(low)]
        names.append(np.unique(both, return_inverse=True)[1].astype(np.int32))
        size *= 2
    return names


def _common(names: list[np.ndarray], a: np.ndarray, b: np.ndarray, backwards: bool) -> np.ndarray:
    """How many values are equal from places ``a`` and ``b`` on, or before them if ``backwards``; a < b."""
    n = len(names[0])
    found = np.zeros(len(a), np.int64)
    for level in range(len(names) - 1, -1, -1):
        size = 1 << level
        low, high = (a - found - size, b - found - size) if backwards else (a + found, b + found)
        able = (low >= 0) & (high + size <= n)
        equal = np.zeros(len(a), bool)
        equal[able] = names[level][low[able]] == names[level][high[able]]
        found[equal] += size
    return found


def periodic_runs(values: np.ndarray, least: int, repeats: int) -> np.ndarray:
    """Rows (start, length, period) of the sequence's runs, by start and then period.

    A run is a stretch that repeats with its smallest period and that no
    neighbouring value extends; those of at least ``least`` values and
    ``repeats`` (2 or more) periods are returned.  Every run holds a Lyndon word of its
    period's length that is the longest one at its place, under the order of
    the values or its reverse.  Each of these words is extended both ways as
    far as the sequence repeats it.
    """
    if len(values) < least:
        return np.empty((0, 3), np.int64)
    ranks = np.unique(values, return_inverse=True)[1].astype(np.int64)
    names = _blocks(ranks)
    place = np.arange(len(ranks))
    found = []
    for order in (ranks, ranks.max() - ranks):
        period = np.array(longest_lyndon_words(order.tolist()), np.int64)
        low = np.flatnonzero(place + period < len(ranks))
        period, high = period[low], low + period[low]
        before = _common(names, low, high, True)
        length = before + period + _common(names, low, high, False)
        long = length >= np.maximum(least, repeats * period)
        found.append(np.stack([(low - before)[long], length[long], period[long]], axis=1))
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]
