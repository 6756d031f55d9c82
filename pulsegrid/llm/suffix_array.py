"""Suffix sorting in linear time by grouping suffixes."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> list[int]:
    """Starts of all suffixes in their sorted order.

    The last symbol must be smaller than all others and stand nowhere else.

    First, suffixes are grouped by the longest Lyndon word they begin with.
    Groups are taken from the largest on: each suffix of a group points to the
    nearest one before it in a smaller group, and those pointed at move up
    behind the rest of their group, the more often the further. Then the groups
    give the order: going through the sorted suffixes from the smallest on, the
    suffix one symbol longer, and those its pointers lead to, each take the
    next free place of their group. Nothing is renamed or sorted again.
    """
    order = np.argsort(symbols, kind="stable")
    n = len(order)
    new = np.flatnonzero(np.append(True, np.diff(symbols[order]) != 0))
    sizes = np.diff(np.append(new, n))
    by_group = order.tolist()
    at = np.empty(n, np.int64)
    at[order] = np.arange(n)
    group = np.empty(n, np.int64)
    group[order] = np.repeat(new, sizes)
    at, group = at.tolist(), group.tolist()
    size = np.zeros(n, np.int64)
    size[new] = sizes
    size = size.tolist()
    smaller = [-1] * n

    end = n
    while end:
        low = group[by_group[end - 1]]
        pointed: dict[int, int] = {}
        for i in sorted(by_group[low:end]):
            j = i - 1
            while j >= 0 and group[j] >= low:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                pointed[j] = pointed.get(j, 0) + 1
        subsets: dict[tuple[int, int], list[int]] = {}
        for j, times in pointed.items():
            subsets.setdefault((-times, group[j]), []).append(j)
        for (_, old), moved in sorted(subsets.items()) if len(subsets) > 1 else subsets.items():
            rest = size[old] - len(moved)
            if not rest:
                continue
            place = old + size[old]
            for j in moved:
                place -= 1
                other, from_ = by_group[place], at[j]
                by_group[from_], by_group[place] = other, j
                at[other], at[j] = from_, place
            for j in moved:
                group[j] = place
            size[old], size[place] = rest, len(moved)
        end = low

    free = list(range(n))
    found = [-1] * n
    placed = bytearray(n)
    found[0], placed[n - 1] = n - 1, 1
    for i in range(n):
        j = found[i] - 1
        while j >= 0 and not placed[j]:
            g = group[j]
            found[free[g]] = j
            free[g] += 1
            placed[j] = 1
            j = smaller[j]
    return found
