"""Pairs of similar sets by two signature trees walked against each other.

A node stands for a run of sets.  It knows their smallest and largest size and,
for each of ``BITS`` groups of tokens, the most tokens that one of its sets has
there: an OR of bitmaps that also stays right where tokens share a bit.  Two nodes
are only opened if their sizes can match and their largest possible overlap is
enough.  Only connections are asked for, so nodes whose sets are all joined
already are skipped as well.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

BITS = 4096
LEAF = 32
FAN_OUT = 8


class _Groups:
    """Which sets are joined; the smaller group takes the label of the larger one."""

    def __init__(self, n: int) -> None:
        self.label = np.arange(n)
        self.members = {i: [i] for i in range(n)}

    def join(self, a: int, b: int) -> None:
        a, b = int(self.label[a]), int(self.label[b])
        if a == b:
            return
        if len(self.members[a]) < len(self.members[b]):
            a, b = b, a
        moved = self.members.pop(b)
        self.label[moved] = a
        self.members[a] += moved


class _Node:
    def __init__(self, begin: int, end: int, most: np.ndarray, sizes: np.ndarray, children: list[_Node]) -> None:
        self.begin, self.end, self.most, self.children = begin, end, most, children
        self.least_size, self.most_size = sizes[begin:end].min(), sizes[begin:end].max()


class SetJoin:
    """Sets of 64-bit tokens, of which two are linked if intersection / union is ``percent`` or more."""

    def __init__(self, sets: Sequence[np.ndarray], percent: int, resident: np.ndarray | None = None) -> None:
        """Sets that aren't ``resident`` are visitors: they are compared with residents only."""
        self.percent = percent
        resident = np.ones(len(sets), bool) if resident is None else resident
        size = np.array([len(s) for s in sets])
        lowest = np.array([s[0] if len(s) else 0 for s in sets], np.uint64)
        self.order = np.lexsort((lowest, size, ~resident))
        self.split = int(resident.sum())
        sets = [sets[i] for i in self.order]
        self.sizes = size[self.order]
        tokens = np.concatenate(sets) if sets else np.empty(0, np.uint64)
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        _, token, times = np.unique(tokens, return_inverse=True, return_counts=True)
        # A token that only one set has is in no intersection.
        shared = times[token] > 1
        self.commonness = np.bincount(owner, times[token], len(sets)) / np.maximum(self.sizes, 1)
        self.token, owner = token[shared], owner[shared]
        self.begin = np.searchsorted(owner, np.arange(len(sets) + 1))
        self.flag = np.zeros(len(times) + 1, bool)
        self.groups = _Groups(len(sets))

    def _tree(self, begin: int, end: int) -> _Node:
        nodes = []
        for a in range(begin, end, LEAF):
            b = min(a + LEAF, end)
            most = np.zeros(BITS, np.uint16)
            for i in range(a, b):
                own = np.bincount(self.token[self.begin[i] : self.begin[i + 1]] % BITS, minlength=BITS)
                np.maximum(most, np.minimum(own, 65535).astype(np.uint16), out=most)
            nodes.append(_Node(a, b, most, self.sizes, []))
        while len(nodes) > 1:
            nodes = [_Node(some[0].begin, some[-1].end, np.max([n.most for n in some], axis=0), self.sizes, some)
                     for some in (nodes[i : i + FAN_OUT] for i in range(0, len(nodes), FAN_OUT))]
        return nodes[0]

    def _hopeless(self, a: _Node, b: _Node) -> bool:
        p = self.percent
        if 100 * a.most_size < p * b.least_size or 100 * b.most_size < p * a.least_size:
            return True
        label = self.groups.label
        if label[a.begin] == label[b.begin] and (label[a.begin : a.end] == label[a.begin]).all() \
                and (label[b.begin : b.end] == label[a.begin]).all():
            return True
        overlap = int(np.minimum(a.most, b.most).sum(dtype=np.int64))
        return (100 + p) * overlap < p * int(a.least_size + b.least_size)

    def _compare(self, a: _Node, b: _Node) -> None:
        """Exact intersections of every set of one leaf with all of the other."""
        p, label = self.percent, self.groups.label
        token = self.token[self.begin[b.begin] : self.begin[b.end]]
        owner = np.repeat(np.arange(b.end - b.begin), np.diff(self.begin[b.begin : b.end + 1]))
        for i in range(a.begin, a.end):
            if (label[b.begin : b.end] == label[i]).all():
                continue
            own = self.token[self.begin[i] : self.begin[i + 1]]
            self.flag[own] = True
            both = np.bincount(owner[self.flag[token]], minlength=b.end - b.begin)
            self.flag[own] = False
            fits = ((100 + p) * both >= p * (self.sizes[i] + self.sizes[b.begin : b.end])) & (both > 0)
            for j in np.flatnonzero(fits) + b.begin:
                self.groups.join(i, j)

    def roots(self) -> np.ndarray:
        """For each set, in the order given, the place of one set of its group."""
        n = len(self.sizes)
        if self.split:
            top = self._tree(0, self.split)
            other = top if self.split == n else self._tree(self.split, n)
            pairs = [(top, other)]
            while pairs:
                a, b = pairs.pop()
                if self._hopeless(a, b):
                    continue
                if not a.children and not b.children:
                    self._compare(a, b)
                elif a is b:
                    # The last pair is opened first: what lies together is joined before it is compared with others.
                    own = a.children
                    pairs += [(x, y) for i, x in enumerate(own) for y in own[i + 1 :]] + [(x, x) for x in own]
                elif not b.children or a.children and a.end - a.begin >= b.end - b.begin:
                    pairs += [(x, b) for x in a.children]
                else:
                    pairs += [(a, y) for y in b.children]
        found = np.empty(n, np.int64)
        found[self.order] = self.order[self.groups.label]
        return found

    def typical(self, most: int) -> np.ndarray:
        """Places of the sets whose tokens most others share: originals rather than altered copies."""
        return self.order[np.argsort(-self.commonness, kind="stable")[:most]]
