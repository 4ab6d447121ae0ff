"""Division of a network into areas within which most of its traffic stays."""

from __future__ import annotations

import numpy as np

GAIN = 1e-9


def modularity(traffic: np.ndarray, areas: np.ndarray) -> float:
    """Share of traffic inside areas, less what it would be if ends met at random. ``traffic`` adds up to 1."""
    member = np.equal.outer(np.unique(areas), areas).astype(float)
    return float(np.trace(member @ traffic @ member.T) - ((member @ traffic.sum(axis=1)) ** 2).sum())


def _settle(traffic: np.ndarray, areas: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Move single nodes to the area that gains most, or to an empty one, until no move gains."""
    areas, ends = areas.copy(), traffic.sum(axis=1)
    links, total = np.zeros((len(areas), len(areas) + 1)), np.zeros(len(areas) + 1)
    for node, area in enumerate(areas):
        links[:, area] += traffic[:, node]
        total[area] += ends[node]
    moved = True
    while moved:
        moved = False
        for node in order:
            own = areas[node]
            gain = links[node] - ends[node] * total
            gain[own] += ends[node] ** 2 - traffic[node, node]
            target = int(np.argmax(gain))
            if gain[target] > gain[own] + GAIN:
                links[:, own] -= traffic[:, node]
                links[:, target] += traffic[:, node]
                total[own] -= ends[node]
                total[target] += ends[node]
                areas[node], moved = target, True
    return np.unique(areas, return_inverse=True)[1]


def find_areas(traffic: np.ndarray, tries: int = 8) -> np.ndarray:
    """The number of each node's area, for symmetric ``traffic`` that adds up to 1.

    Single nodes and then whole areas move while that raises modularity. The best of
    several runs in random orders is returned; no single move or merger improves it.
    """
    pick = np.random.default_rng(1)
    best, most = np.zeros(len(traffic), np.int64), -np.inf
    for _ in range(tries):
        areas = _settle(traffic, np.arange(len(traffic)), pick.permutation(len(traffic)))
        while True:
            member = np.equal.outer(np.arange(areas.max() + 1), areas).astype(float)
            merged = _settle(member @ traffic @ member.T, np.arange(len(member)), pick.permutation(len(member)))
            if merged.max() == areas.max():
                break
            areas = _settle(traffic, merged[areas], pick.permutation(len(traffic)))
        reached = modularity(traffic, areas)
        if reached > most + GAIN:
            best, most = areas, reached
    return best
