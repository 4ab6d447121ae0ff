"""Weekly patterns that places mix: counts by place and hour of the week, factorised into two profiles.

Each place's counts are taken as drawn from a mixture of two profiles over the
168 hours of a week. Rounds alternate between the most likely mixture of every
place, which tasks find on their own, and better profiles from the sums over all
places. Only these sums, 336 numbers per batch of places, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

HOURS = 7 * 24
# Counts added to every hour of a profile, so that no hour is impossible.
SPREAD = 0.01


def hourly_grid(hours: pa.Array, counts: pa.Array) -> np.ndarray:
    """One row of 168 counts per place, from lists of hours and of their counts."""
    grid = np.zeros((len(hours), HOURS))
    grid[np.repeat(np.arange(len(hours)), pc.list_value_length(hours)), hours.flatten()] = counts.flatten()
    return grid


def first_shares(counts: np.ndarray, profiles: np.ndarray) -> np.ndarray:
    """Each row's most likely share of the first profile.

    One more count for either profile keeps places with few counts near the middle.
    The likelihood has one peak, which halving the interval finds.
    """
    low, high = np.zeros(len(counts)), np.ones(len(counts))
    for _ in range(40):
        share = (low + high) / 2
        mixed = profiles[1] + np.outer(share, profiles[0] - profiles[1])
        rises = (counts / mixed) @ (profiles[0] - profiles[1]) + 1 / share - 1 / (1 - share) > 0
        low, high = np.where(rises, share, low), np.where(rises, high, share)
    return (low + high) / 2


def of_first(shares: np.ndarray, profiles: np.ndarray) -> np.ndarray:
    """The chance that a count of each row and hour belongs to the first profile."""
    first = np.outer(shares, profiles[0])
    return first / (first + np.outer(1 - shares, profiles[1]))


def _sums(profiles: np.ndarray):
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = hourly_grid(batch["hours"], batch["counts"])
            shares = first_shares(counts, profiles)
            first = counts * of_first(shares, profiles)
            mixed = profiles[1] + np.outer(shares, profiles[0] - profiles[1])
            fit = (counts * np.log(mixed)).sum() + np.log(shares * (1 - shares)).sum()
            yield pa.RecordBatch.from_pydict({
                "fit": [fit], "belonging": [np.concatenate([first.sum(axis=0), (counts - first).sum(axis=0)])]})

    return sums


def fit_profiles(places: DataFrame, start: np.ndarray, rounds: int = 60, gain: float = 1e-5) -> tuple[np.ndarray, list[float]]:
    """Two profiles of 168 hourly shares, and the log-likelihood that each round reached.

    ``places`` has one row per place with the lists ``hours`` (0 is Monday's first) and
    ``counts``; it is read every round, so it should be a written table. Rounds end
    once one gains less than ``gain`` per count. The profiles keep the order of ``start``.
    """
    profiles, fits = start / start.sum(axis=1, keepdims=True), []
    for _ in range(rounds):
        parts = places.select("hours", "counts").mapInArrow(_sums(profiles), "fit double, belonging array<double>").collect()
        if not parts:
            break
        fits.append(sum(p["fit"] for p in parts) + SPREAD * float(np.log(profiles).sum()))
        belonging = np.sum([p["belonging"] for p in parts], axis=0).reshape(2, HOURS)
        if len(fits) > 1 and fits[-1] - fits[-2] < gain * belonging.sum():
            break
        profiles = belonging + SPREAD
        profiles /= profiles.sum(axis=1, keepdims=True)
    return profiles, fits
