"""Lasting changes of level in short series, as the exact optimum over all divisions."""

from __future__ import annotations

import numpy as np


def level_periods(series: np.ndarray, shortest: int = 4) -> list[tuple[int, int]]:
    """Divide ``series`` into periods (first, one past the last) of at least ``shortest`` values around steady levels.

    The division has the least sum of squared distances from the periods' means
    plus, for every break, four times the noise times ln(length); the noise
    is half the mean squared step between neighbours. Equal costs go to fewer
    periods, then to earlier breaks.
    """
    n = len(series)
    if n < 2 * shortest:
        return [(0, n)]
    # Distances from the overall mean keep rounding errors of the running sums small.
    x = series - series.mean()
    sums, squares = np.append(0, np.cumsum(x)), np.append(0, np.cumsum(x * x))
    penalty = 2 * np.mean(np.diff(series) ** 2) * np.log(n)
    equal = 1e-11 * (squares[-1] + penalty)
    best: dict[int, tuple[float, tuple[int, ...]]] = {0: (0.0, ())}
    for end in range(shortest, n + 1):
        for start in [s for s in best if s <= end - shortest]:
            inside = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
            breaks = best[start][1] + ((start,) if start else ())
            cost = best[start][0] + max(inside, 0.0) + (penalty if start else 0.0)
            if end not in best or cost < best[end][0] - equal or (
                    cost <= best[end][0] + equal and (len(breaks), breaks) < (len(best[end][1]), best[end][1])):
                best[end] = (cost, breaks)
    edges = [0, *best[n][1], n]
    return list(zip(edges, edges[1:]))
