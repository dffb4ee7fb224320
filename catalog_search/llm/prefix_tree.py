"""Links between similar sets, found in a prefix tree."""

from __future__ import annotations

import numpy as np


class PrefixTree:
    """Sets as ascending sequences of ranks, with common beginnings stored once.

    Each node stands for the sets ``lo`` to ``hi`` of the sorted list and holds
    the ranks they share beyond its parent.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
        self.sets = [sets[i] for i in self.order]
        sizes = np.array([len(s) for s in self.sets])
        self.nodes: list[tuple] = []
        waiting = [(0, len(sets), 0, None)]
        while waiting:
            lo, hi, depth, parent = waiting.pop()
            first, last = self.sets[lo], self.sets[hi - 1]
            short = min(len(first), len(last))
            differs = np.flatnonzero(first[depth:short] != last[depth:short])
            end = depth + int(differs[0]) if len(differs) else short
            children: list[int] = []
            if parent is not None:
                parent.append(len(self.nodes))
            self.nodes.append((lo, hi, end, first[depth:end], int(sizes[lo:hi].min()), int(sizes[lo:hi].max()), children))
            if hi - lo > 1:
                heads = np.array([s[end] if len(s) > end else -1 for s in self.sets[lo:hi]], np.int64)
                edges = [0, *(np.flatnonzero(np.diff(heads)) + 1).tolist(), hi - lo]
                waiting += [(lo + a, lo + b, end, children) for a, b in zip(edges, edges[1:])]


def similar_links(sets: list[np.ndarray], copies: np.ndarray, split: int = 0,
                  percent: int = 80) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Links that join all sets connected by a Jaccard similarity of ``percent`` or more, and each set's matches.

    Every match counts with its number of ``copies``, whether or not its link is needed.  With ``split``, only pairs of one set before that position and one from it
    on are compared.  The sets must differ.  All sets walk the tree together
    and carry their overlaps with the path so far, so common beginnings are
    counted once.  A set leaves a branch when even a full match of the
    remaining length cannot reach the threshold.
    """
    links: list[tuple[int, int]] = []
    matches = np.zeros(len(sets), np.int64)
    if len(sets) < 2:
        return links, matches
    values, ranks, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.empty(len(values), np.int64)
    place[np.argsort(-counts, kind="stable")] = np.arange(len(values))
    parts = [np.sort(p) for p in np.split(place[ranks], np.cumsum([len(s) for s in sets])[:-1])]
    tree = PrefixTree(parts[split:])
    n = split or len(sets)
    sizes = np.array([len(p) for p in parts[:n]])
    begins = np.cumsum(sizes) - sizes
    held, owners = np.concatenate(parts[:n]), np.repeat(np.arange(n), sizes)
    places = owners * len(values) + held
    by_rank = np.argsort(held, kind="stable")
    edges = np.searchsorted(held[by_rank], np.arange(len(values) + 1))
    owners = owners[by_rank]
    labels = np.arange(len(sets))
    waiting = [(0, np.arange(n), np.zeros(n, np.int64))]
    while waiting:
        k, active, overlap = waiting.pop()
        lo, hi, end, ranks, least, most, children = tree.nodes[k]
        left = sizes[active] - overlap
        if len(ranks):
            found = np.concatenate([owners[a:b] for a, b in zip(edges[ranks].tolist(), edges[ranks + 1].tolist())])
            overlap = overlap + np.bincount(found, minlength=n)[active]
            left = sizes[active] + begins[active] - np.searchsorted(places, active * len(values) + ranks[-1], "right")
        fits = (100 + percent) * (overlap + np.minimum(left, most - end)) >= percent * (sizes[active] + least)
        active, overlap = active[fits], overlap[fits]
        if hi - lo > 1:
            if len(active):
                waiting += [(c, active, overlap) for c in children]
            continue
        i = split + tree.order[lo]
        active = active[active != i]
        matches[i] += copies[active].sum()
        if split:
            matches[active] += copies[i]
        while len(active := active[labels[active] != labels[i]]):
            links.append((i, int(active[0])))
            labels[labels == labels[active[0]]] = labels[i]
    return links, matches
