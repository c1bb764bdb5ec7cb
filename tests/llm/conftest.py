from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def prose():
    """Made-up sentences for the tests: ``prose(seed, n)`` gives ``n`` words from a large vocabulary."""

    def make(seed: int, n: int) -> str:
        rng = random.Random(seed)
        return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(n))

    return make


def union_find(nodes, links):
    """Smallest node reachable from each node."""
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


@pytest.fixture(scope="session")
def components():
    return union_find
