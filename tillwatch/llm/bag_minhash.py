"""BagMinHash signatures of multisets (Ertl, "BagMinHash: minwise hashing for weighted sets").

Conceptually, there is one Poisson process per element and unit of weight. Each point is assigned
to a random signature slot, and each slot stores the earliest arrival time over the bag's units.
The probability that two bags collide in a slot is exactly their weighted Jaccard similarity.

Units are never simulated individually. Their processes are merged into levels covering the weight
intervals (0, 1], (1, 2], (2, 4], (4, 8] and so on. Each point of a merged process is mapped to a
unit by bisection, one random bit per split, and is accepted if that unit lies within the element's
weight. A process stops once it passes the largest slot value, so most elements draw a single point.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillwatch.llm.arrays import GOLDEN_GAMMA, positions_within_runs, mix64

MAX_SLOTS = 4096

# Time is measured in integer ticks so that arrival times do not depend on summation order.
_TICKS_PER_UNIT = 2.0**44
_INFINITE_TIME = np.iinfo(np.int64).max
_POINTS_PER_STEP = 2**15
_MAX_POINTS_PER_PROCESS = 64


class Multisets(NamedTuple):
    """Multisets as parallel arrays of distinct elements, integer weights (>= 1) and bag indices."""

    elements: np.ndarray
    weights: np.ndarray
    owners: np.ndarray


def minhash_signatures(
    bags: Multisets, n_bags: int, n_slots: int, seed: int = 0
) -> np.ndarray:
    """Compute a signature of ``n_slots`` values for each bag, one row per bag."""
    processes = _PoissonProcesses(bags, seed)
    signatures = np.full((n_bags, n_slots), _INFINITE_TIME)
    # Most bags fill every slot within the initial time horizon. It is extended until all have.
    stride = (
        _TICKS_PER_UNIT
        * n_slots
        / np.bincount(bags.owners, bags.weights, n_bags).clip(1)
    )
    horizon = stride * (np.log(n_slots) + 1)
    active = np.arange(len(processes.time))
    while len(active):
        pending, limit = active, horizon.astype(np.int64)
        while len(
            pending := pending[
                processes.time[pending] <= limit[processes.owners[pending]]
            ]
        ):
            processes.advance(pending, signatures)
        max_times = signatures.max(axis=1)
        active = active[processes.time[active] < max_times[processes.owners[active]]]
        horizon += 2 * stride
    return signatures


class _PoissonProcesses:
    """State of the merged Poisson processes, one per element and weight level."""

    def __init__(self, bags: Multisets, seed: int) -> None:
        n_levels = np.frexp(bags.weights - 1)[1] + 1
        levels = positions_within_runs(n_levels)
        lower_bounds = (1 << levels) >> 1
        self.owners = np.repeat(bags.owners, n_levels)
        self.units = np.maximum(lower_bounds, 1)
        self.units_held = np.repeat(bags.weights, n_levels) - lower_bounds
        level_keys = mix64(np.arange(64, dtype=np.uint64) + np.uint64(64 * seed + 1))
        self.state = mix64(np.repeat(bags.elements, n_levels) ^ level_keys[levels])
        self.time = np.zeros(len(levels), np.int64)

    def advance(self, indices: np.ndarray, signatures: np.ndarray) -> None:
        """Draw the next points of the selected processes and update ``signatures`` in place.

        The fewer processes are selected, the more points each one draws.
        """
        n_points = min(1 + _POINTS_PER_STEP // len(indices), _MAX_POINTS_PER_PROCESS)
        states = (
            self.state[indices]
            + GOLDEN_GAMMA * np.arange(1, n_points + 1, dtype=np.uint64)[:, None]
        )
        draws = mix64(states)
        units = self.units[indices]
        uniform = ((draws >> 11).view(np.int64) + 1) * 2.0**-53
        gaps = 1 + (np.log(uniform) * (-_TICKS_PER_UNIT / units)).astype(np.int64)
        times = self.time[indices] + gaps.cumsum(axis=0)
        self.state[indices], self.time[indices] = states[-1], times[-1]

        random_bits = mix64(draws)
        accepted = (random_bits & 0xFFFFFFFF).view(
            np.int64
        ) & units - 1 < self.units_held[indices]
        n_slots = signatures.shape[1]
        flat_indices = self.owners[indices] * n_slots + (
            (random_bits >> 32).view(np.int64) * n_slots >> 32
        )
        np.minimum.at(signatures.ravel(), flat_indices[accepted], times[accepted])
