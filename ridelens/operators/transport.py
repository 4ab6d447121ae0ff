"""Cheapest transport from places with too much to places with too little."""

from __future__ import annotations

import numpy as np

# Pairs that are priced together when looking for a cheaper way.
PRICED_PAIRS = 16_384


def _nearest_first(supply: np.ndarray, demand: np.ndarray, cost: np.ndarray) -> list[tuple[int, int, int]]:
    """Supplier, taker and amount of a plan that serves the cheapest pairs first."""
    left, missing, moves = supply.tolist(), demand.tolist(), []
    for giver, taker in zip(*(x.tolist() for x in np.divmod(np.argsort(cost, axis=None, kind="stable"), cost.shape[1]))):
        if left[giver] and missing[taker]:
            amount = min(left[giver], missing[taker])
            left[giver] -= amount
            missing[taker] -= amount
            moves.append((giver, taker, amount))
    return moves


def cheapest_transport(supply: np.ndarray, demand: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Amounts to carry from every supplier (rows) to every taker (columns) at the least total cost.

    ``supply`` and ``demand`` are whole numbers with equal sums. This is the network simplex method:
    the pairs in use form a tree, whose prices show which unused pair would save most. That pair takes
    over as much as the tree allows, and the pair that this empties leaves the tree. Amounts move in
    bulk, so the work depends on the number of places and not on how much they hold.
    """
    givers, takers = cost.shape
    sent = np.zeros(cost.shape, np.int64)
    if not demand.all():
        served = demand > 0
        sent[:, served] = cheapest_transport(supply, demand[served], cost[:, served])
        return sent
    if not sent.size:
        return sent
    # Suppliers come first, then takers, then the root, a taker of nothing that joins separate parts of the plan.
    root = givers + takers
    near = [[] for _ in range(root)]
    for giver, taker, amount in _nearest_first(supply, demand, cost):
        near[giver].append((givers + taker, amount))
        near[givers + taker].append((giver, amount))
    parent, flow = [-1] * (root + 1), [0] * (root + 1)  # of each place: the next one towards the root, and what moves between
    children = [set() for _ in range(root + 1)]
    price = np.zeros(root + 1)
    for start in range(givers):
        if parent[start] < 0:
            parent[start] = root
            children[root].add(start)
            reached = [start]
            for place in reached:
                for other, amount in near[place]:
                    if other != parent[place]:
                        parent[other], flow[other] = place, amount
                        children[place].add(other)
                        price[other] = cost[min(place, other), max(place, other) - givers] - price[place]
                        reached.append(other)

    least = -1e-11 * np.abs(cost).max()
    rows = max(1, PRICED_PAIRS // takers)
    first = idle = 0
    while idle < givers:
        saving = cost[first:first + rows] - price[first:min(first + rows, givers), None] - price[givers:root]
        best = int(saving.argmin())
        change = saving.flat[best]
        if change >= least:
            idle += len(saving)
            first = (first + rows) if first + rows < givers else 0
            continue
        idle = 0
        giver, taker = first + best // takers, givers + best % takers

        # The ways of both places to where they meet; along them, every other pair gives up what the new one takes.
        up, place = [], giver
        while place != root:
            up.append(place)
            place = parent[place]
        seen, down, place = {p: i for i, p in enumerate(up)}, [], taker
        while place != root and place not in seen:
            down.append(place)
            place = parent[place]
        up = up[:seen.get(place, len(up))]
        # Of several pairs that become empty, the last one round from the meeting place goes, so no tree comes back.
        amount, leaving = None, None
        for place in up[::-1]:
            if place < givers and (amount is None or flow[place] <= amount):
                amount, leaving = flow[place], place
        from_giver = True
        for place in down:
            if place >= givers and (amount is None or flow[place] <= amount):
                amount, leaving, from_giver = flow[place], place, False
        for place in up:
            flow[place] += -amount if place < givers else amount
        for place in down:
            flow[place] += amount if place < givers else -amount

        # The part cut off hangs on the new pair from now on.
        place, above, moved = (giver, taker, amount) if from_giver else (taker, giver, amount)
        end = place
        while True:
            old, held = parent[place], flow[place]
            children[old].discard(place)
            parent[place], flow[place] = above, moved
            children[above].add(place)
            if place == leaving:
                break
            place, above, moved = old, place, held
        part = [end]
        for place in part:
            part.extend(children[place])
        part = np.array(part)
        price[part] += np.where((part < givers) == from_giver, change, -change)
    for place in range(root):
        if parent[place] != root:
            sent[min(place, parent[place]), max(place, parent[place]) - givers] = flow[place]
    return sent
