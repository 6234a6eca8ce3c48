"""Sets of n-grams in a prefix tree, searched for sets that overlap enough."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

#: Cells of the table of sets that ask at once by items.
ASKED_CELLS = 16_000_000


@dataclass
class _Node:
    """Sets low..high-1 in path order, which share the items start..stop-1 of their paths.

    ``shortest`` is the size of the smallest of these sets, ``longest`` the length of their longest path.
    """

    low: int
    high: int
    start: int
    stop: int = 0
    shortest: int = 0
    longest: int = 0
    below: list[_Node] = field(default_factory=list)


def _shared_start(a: np.ndarray, b: np.ndarray) -> int:
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    return int(differ[0]) if len(differ) else n


def _tree(paths: list[np.ndarray], sizes: np.ndarray) -> _Node:
    lengths = np.array([len(p) for p in paths])
    shared = np.array([0] + [_shared_start(a, b) for a, b in zip(paths, paths[1:])])
    root = _Node(0, len(paths), 0)
    todo = [root]
    while todo:
        node = todo.pop()
        node.shortest, node.longest = sizes[node.low : node.high].min(), lengths[node.low : node.high].max()
        if node.high - node.low == 1:
            node.stop = int(lengths[node.low])
            continue
        within = shared[node.low + 1 : node.high]
        node.stop = int(within.min())
        cuts = [node.low, *(np.flatnonzero(within == node.stop) + node.low + 1).tolist(), node.high]
        node.below = [_Node(a, b, node.stop) for a, b in zip(cuts, cuts[1:])]
        todo += node.below
    return root


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set of distinct items, the number of its group: sets joined by links of ``percent`` Jaccard similarity or more.

    Items are ordered by how many sets hold them, the most frequent first, so
    near copies share long paths; items of one set alone only count for its size.
    Many sets ask the tree at once, and what they overlap with a path is counted
    once for all sets below it. A set no longer asks in a subtree when even all
    items that remain on both sides could not make a link, or when all sets there
    are in its group already: their links would change nothing.
    """
    sizes = np.array([len(s) for s in sets])
    items, where, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(items), dtype=np.int64)
    rank[np.argsort(-times, kind="stable")] = np.arange(len(items))
    n_repeated = int(np.count_nonzero(times > 1))
    paths = [np.sort(p[p < n_repeated]) for p in np.split(rank[where], np.cumsum(sizes)[:-1])]
    order = sorted(range(len(paths)), key=lambda i: paths[i].astype(">u4").tobytes())
    paths, sizes = [paths[i] for i in order], sizes[order]
    root, group = _tree(paths, sizes), np.arange(len(paths))
    at_once = max(1, ASKED_CELLS // max(1, n_repeated))
    for first in range(0, len(paths), at_once):
        _ask(root, paths, sizes, group, first, min(first + at_once, len(paths)), n_repeated, percent)
    out = np.empty(len(paths), dtype=np.int64)
    out[order] = group
    return out


def _ask(root: _Node, paths: list[np.ndarray], sizes: np.ndarray, group: np.ndarray, first: int, last: int, n_items: int, percent: int) -> None:
    """Join in ``group`` the sets first..last-1 with those after them in path order that they link with."""
    asked = np.zeros((n_items, last - first), dtype=np.uint8)
    for i in range(first, last):
        asked[paths[i], i - first] = 1
    passed = np.cumsum(asked, axis=0, dtype=np.int32)
    own, lengths = sizes[first:last], np.array([len(p) for p in paths[first:last]])
    todo = [(root, np.arange(last - first), np.zeros(last - first, dtype=np.int64))]
    while todo:
        node, asking, overlap = todo.pop()
        below = group[node.low : node.high]
        goes_on = asking + first < node.high - 1
        if (below == below[0]).all():
            goes_on &= group[asking + first] != below[0]
        asking, overlap = asking[goes_on], overlap[goes_on]
        if not len(asking):
            continue
        step = paths[node.low][node.start : node.stop]
        left = lengths[asking]
        if len(step):
            overlap = overlap + asked[step].sum(axis=0, dtype=np.int32)[asking]
            left = left - passed[step[-1]][asking]
        most = overlap + np.minimum(left, node.longest - node.stop)
        may_link = 100 * most >= percent * (own[asking] + np.maximum(node.shortest, most) - most)
        asking, overlap = asking[may_link], overlap[may_link]
        if node.below:
            todo += [(x, asking, overlap) for x in node.below]
        elif len(asking):
            group[np.isin(group, group[asking + first])] = group[node.low]
