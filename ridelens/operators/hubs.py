"""Importance of the nodes of a network to those who keep travelling through it."""

from __future__ import annotations

import numpy as np

FOLLOW = 0.85


def walk_shares(start: np.ndarray, end: np.ndarray, rides: np.ndarray, nodes: int, error: float = 1e-12) -> np.ndarray:
    """The share of its stops that an endless random walk makes at each node.

    With probability ``FOLLOW`` the walk takes one of the rides that leave its
    node; otherwise, and where none leaves, it goes on from any node. A step
    costs as much as the network has links.
    """
    leaving = np.bincount(start, rides, nodes)
    chance = FOLLOW * rides / leaving[start]
    jump = np.where(leaving > 0, 1 - FOLLOW, 1.0)
    shares, change = np.full(nodes, 1 / nodes), np.inf
    while change > error:
        moved = np.bincount(end, chance * shares[start], nodes) + (jump @ shares) / nodes
        change, shares = np.abs(moved - shares).sum(), moved
    return shares
