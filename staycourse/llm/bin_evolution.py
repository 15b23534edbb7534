"""One island of a grouping genetic algorithm for bin packing (Falkenauer, 1996)."""

from __future__ import annotations

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_INJECTED_BINS = 4
_MUTATED_BINS = 6


@dataclass(frozen=True)
class Packing:
    """A candidate solution: each item's bin ID (numbered contiguously) and each bin's load."""

    bins: np.ndarray
    fills: np.ndarray
    # Lower is better: fewer bins, then uneven loads, as a nearly empty bin is easier to eliminate.
    cost: tuple[int, int]


@dataclass(frozen=True)
class Island:
    """Evolves a population of packings for one list of items. Genes are bins, not items."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def packing(self, bins: np.ndarray) -> Packing:
        """Build a packing from per-item bin IDs, dropping empty bins and renumbering the rest."""
        fills = np.bincount(bins, self.lengths).astype(np.int64)
        used = fills > 0
        renumbered = np.cumsum(used, dtype=np.int32)[bins] - 1
        return Packing(renumbered, fills[used], (int(used.sum()), -int(fills @ fills)))

    def founders(self, count: int) -> list[Packing]:
        """Build the initial population by best-fit decreasing with increasing sort-order jitter."""
        unassigned = np.full(len(self.lengths), -1)
        jitters = (
            self.random.normal(1, i / 20, len(self.lengths)) for i in range(count)
        )
        return [
            self._best_fit(unassigned, np.argsort(-self.lengths * noise))
            for noise in jitters
        ]

    def evolve(
        self, population: list[Packing], size: int, max_offspring: int
    ) -> list[Packing]:
        """Evolve the population and return the best ``size`` packings in ascending cost order.

        Stop after ``max_offspring`` crossovers or once the bin count reaches its lower bound.
        """
        lower_bound = max(
            -(-self.lengths.sum() // self.capacity),
            (2 * self.lengths > self.capacity).sum(),
        )
        population = sorted(population, key=lambda p: (p.cost, p.bins.tobytes()))[:size]
        for _ in range(max_offspring):
            if len(population[0].fills) == lower_bound:
                break
            base_idx, donor_idx = self.random.integers(
                len(population), size=(2, 2)
            ).min(axis=1)
            child = self.cross(population[base_idx], population[donor_idx])
            if all(child.cost != other.cost for other in population):
                insort(population, child, key=lambda p: p.cost)
                del population[size:]
        return population

    def cross(self, base: Packing, donor: Packing) -> Packing:
        """Apply crossover: inject ``donor`` bins into ``base`` and best-fit the displaced items.

        The injected bins are the fullest donor bins containing items from underfilled base bins.
        Base bins that would duplicate an injected item are emptied. The underfilled bins are also
        emptied, which acts as the mutation step.
        """
        slack = (self.capacity - base.fills) * self.random.exponential(
            size=len(base.fills)
        )
        underfilled = np.argpartition(-slack, min(_MUTATED_BINS, len(slack) - 1))[
            :_MUTATED_BINS
        ]
        underfilled_mask = _bin_membership_mask(base, underfilled)
        candidates = self.random.permutation(np.unique(donor.bins[underfilled_mask]))
        fullest = candidates[
            np.argsort(-donor.fills[candidates], kind="stable")[:_INJECTED_BINS]
        ]
        injected_mask = _bin_membership_mask(donor, fullest)
        removed_mask = underfilled_mask | _bin_membership_mask(
            base, base.bins[injected_mask]
        )
        bins = np.where(removed_mask, -1, base.bins)
        bins[injected_mask] = len(base.fills) + donor.bins[injected_mask]
        displaced = np.flatnonzero(bins < 0)
        return self._best_fit(bins, displaced[np.argsort(-self.lengths[displaced])])

    def _best_fit(self, bins: np.ndarray, item_indices: np.ndarray) -> Packing:
        """Assign each item, in order, to the fullest bin it fits, opening a new bin if needed."""
        assigned_mask = bins >= 0
        fills = np.bincount(bins[assigned_mask], self.lengths[assigned_mask]).astype(
            np.int64
        )
        min_length = self.lengths[item_indices].min(initial=self.capacity)
        open_bins = np.flatnonzero((fills > 0) & (fills + min_length <= self.capacity))
        residuals = sorted(
            zip((self.capacity - fills[open_bins]).tolist(), open_bins.tolist())
        )
        assignments, next_bin_id = [], len(fills)
        for length in self.lengths[item_indices].tolist():
            best_idx = bisect_left(residuals, (length,))
            if best_idx < len(residuals):
                residual, bin_id = residuals.pop(best_idx)
            else:
                residual = self.capacity
                bin_id = next_bin_id
                next_bin_id = next_bin_id + 1
            if residual > length:
                insort(residuals, (residual - length, bin_id))
            assignments.append(bin_id)
        bins = bins.copy()
        bins[item_indices] = assignments
        return self.packing(bins)


def _bin_membership_mask(packing: Packing, bin_ids: np.ndarray) -> np.ndarray:
    is_selected = np.zeros(len(packing.fills), bool)
    is_selected[bin_ids] = True
    return is_selected[packing.bins]
