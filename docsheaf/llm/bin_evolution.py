"""A single island of a grouping genetic algorithm for bin packing (based on Falkenauer, 1996).

Items are represented by their sizes, in descending order. A *packing* is an array that maps each
item to its bin. Genes are whole bins: crossover and mutation add and remove bins, not single items.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

BIN_TYPE = np.dtype("<i4")

_UNASSIGNED_BIN = -1
_MAX_INJECTED_BINS = 8
_MAX_REMOVED_BINS = 8
_MUTATION_RATE = 0.5


@dataclass
class Island:
    """Genetic operators for one set of items. Results are deterministic for a given seed."""

    sizes: np.ndarray
    capacity: int
    random: np.random.Generator

    def loads(self, packing: np.ndarray) -> np.ndarray:
        is_assigned = packing != _UNASSIGNED_BIN
        return np.bincount(packing[is_assigned], self.sizes[is_assigned]).astype(
            np.int64
        )

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Rank by bin count, then prefer uneven loads: a nearly empty bin is easier to remove."""
        loads = self.loads(packing)
        return len(loads), -int(loads @ loads)

    def fewest_bins(self) -> int:
        """Return the Martello-Toth lower bound on the number of bins.

        The bound accounts for space next to large items that medium items cannot use.
        """
        ascending = self.sizes[::-1]
        prefix_sums = np.append(0, np.cumsum(ascending))
        thresholds = np.append(0, np.unique(ascending[2 * ascending <= self.capacity]))
        starts = np.searchsorted(ascending, thresholds)
        ends = np.searchsorted(ascending, self.capacity - thresholds, side="right")
        bounds = (
            len(ascending)
            - ends
            - (prefix_sums[starts] - prefix_sums[ends]) // self.capacity
        )
        return max(int(bounds.max()), np.count_nonzero(2 * ascending > self.capacity))

    def founders(self, count: int) -> list[np.ndarray]:
        """Build the initial population by best-fit decreasing, with increasingly noisy ordering."""
        empty_packing = np.full(len(self.sizes), _UNASSIGNED_BIN, BIN_TYPE)
        return [self.best_fit(empty_packing, disorder=i / count) for i in range(count)]

    def evolve(
        self, packings: list[np.ndarray], size: int, offspring: int
    ) -> list[np.ndarray]:
        """Return the evolved population, best first. Each child may replace the worst packing."""
        population = {self.cost(packing): packing for packing in packings}
        lower_bound = self.fewest_bins()
        for _ in range(offspring):
            costs = sorted(population)[:size]
            if costs[0][0] == lower_bound:
                break
            population = {cost: population[cost] for cost in costs}
            first, second, donor = self.random.integers(len(costs), size=3)
            child = self.crossover(
                population[costs[min(first, second)]], population[costs[donor]]
            )
            if self.random.random() < _MUTATION_RATE:
                child = self.mutate(child)
            population.setdefault(self.cost(child), child)
        return [population[cost] for cost in sorted(population)[:size]]

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins, preferring those whose items the receiver packs poorly.

        Receiver bins that now contain a duplicate item are removed, and their remaining items are
        reassigned by best fit.
        """
        receiver_loads = self.loads(receiver)
        donor_loads = self.loads(donor)
        receiver_slack = np.bincount(donor, self.capacity - receiver_loads[receiver])
        weights = np.where(donor_loads >= np.median(donor_loads), receiver_slack + 1, 0)
        is_injected = self._draw(weights, _MAX_INJECTED_BINS)[donor]
        has_duplicate = np.bincount(receiver, is_injected) > 0
        child = np.where(has_duplicate[receiver], _UNASSIGNED_BIN, receiver)
        child[is_injected] = len(receiver_loads) + donor[is_injected]
        return self.best_fit(child)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Remove random bins, weighted by free capacity, and reassign their items."""
        is_removed = self._draw(self.capacity - self.loads(packing), _MAX_REMOVED_BINS)
        child = np.where(is_removed[packing], _UNASSIGNED_BIN, packing)
        return self.best_fit(child, disorder=self.random.random())

    def best_fit(
        self, partial_packing: np.ndarray, disorder: float = 0.0
    ) -> np.ndarray:
        """Place each unassigned item, largest first, in the fullest bin that can hold it."""
        packing = partial_packing.copy()
        loads = self.loads(partial_packing)
        items = np.flatnonzero(packing == _UNASSIGNED_BIN)
        if disorder:
            noise = self.random.lognormal(0, disorder, len(items))
            items = items[np.argsort(-self.sizes[items] * noise)]
        open_bins = np.flatnonzero((loads > 0) & (loads < self.capacity))
        # Pack free capacity and bin index into one integer to keep the binary search fast.
        bin_keys = np.sort(
            (self.capacity - loads[open_bins]) << 32 | open_bins
        ).tolist()
        assignments, n_bins = [], len(loads)
        for size_key in (self.sizes[items] << 32).tolist():
            index = bisect_left(bin_keys, size_key)
            if index == len(bin_keys):
                bin_keys.append(self.capacity << 32 | n_bins)
                n_bins += 1
            updated_key = bin_keys.pop(index) - size_key
            assignments.append(updated_key & 0xFFFFFFFF)
            if updated_key >> 32:
                insort(bin_keys, updated_key)
        packing[items] = assignments
        return (np.cumsum(np.bincount(packing) > 0) - 1).astype(BIN_TYPE)[packing]

    def _draw(self, weights: np.ndarray, max_count: int) -> np.ndarray:
        """Return a mask selecting a weighted random sample of up to ``max_count`` entries."""
        keys = weights / self.random.exponential(size=len(weights))
        count = min(self.random.integers(1, max_count + 1), len(keys))
        return (keys >= np.partition(keys, -count)[-count]) & (keys > 0)
