"""BK-trees over 64-bit codes, many at once in flat arrays."""

from __future__ import annotations

import numpy as np

#: Distances between 64-bit codes run from 0 to 64.
FAN = 65


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of differing bits."""
    return np.bitwise_count(a ^ b).astype(np.int64)


class BkForest:
    """One tree per group: a child hangs below its parent at their Hamming distance.

    ``tree`` gives the group of each code, from 0 on; codes of a group are distinct. A search compares a code
    with a node and follows only the edges whose distance differs from the one found by at most the radius.
    """

    def __init__(self, codes: np.ndarray, tree: np.ndarray) -> None:
        self.codes = codes
        _, self.root, at = np.unique(tree, return_index=True, return_inverse=True)
        rest = np.setdiff1d(np.arange(len(codes)), self.root)
        at = self.root[at[rest]]
        edges, children = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        while len(rest):
            edge = at * FAN + distance(codes[rest], codes[at])
            new, first, which = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(new)
            children.append(rest[first])
            left = np.ones(len(rest), bool)
            left[first] = False
            rest, at = rest[left], rest[first][which][left]
        edges, children = np.concatenate(edges), np.concatenate(children)
        order = np.argsort(edges)
        self.edges, self.children = edges[order], children[order]

    def search(self, codes: np.ndarray, tree: np.ndarray, radius: int, block: int = 512):
        """Yield arrays of places in ``codes`` and of nodes of the same group at most ``radius`` apart."""
        for begin in range(0, len(codes), block):
            asked = np.arange(begin, min(begin + block, len(codes)))
            node = self.root[tree[asked]]
            while len(asked):
                apart = distance(codes[asked], self.codes[node])
                near = apart <= radius
                if near.any():
                    yield asked[near], node[near]
                low = np.searchsorted(self.edges, node * FAN + np.maximum(apart - radius, 0))
                count = np.searchsorted(self.edges, node * FAN + np.minimum(apart + radius, FAN - 1), side="right") - low
                end = np.cumsum(count)
                asked = np.repeat(asked, count)
                node = self.children[np.arange(len(asked)) + np.repeat(low - end + count, count)]


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest place reachable from each place over the links ``a``-``b`` and those merged before."""
    a, b = np.concatenate([a, np.arange(len(labels))]), np.concatenate([b, labels])
    while True:
        before = labels.copy()
        low = np.minimum(labels[a], labels[b])
        np.minimum.at(labels, a, low)
        np.minimum.at(labels, b, low)
        labels = labels[labels]
        if (labels == before).all():
            return labels
