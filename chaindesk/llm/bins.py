"""Bin packing by swap-based local search.

The search starts from best-fit decreasing. It then applies single-item moves and one-for-one or two-for-one swaps
between underfull bins whenever they increase the sum of squared loads. That sum increases exactly when the target bin
ends up fuller than the source bin was, so free capacity concentrates in a few bins until they are empty.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from itertools import combinations


def pack_bins(
    sizes: Sequence[int],
    capacity: int,
    initial_assignments: Sequence[int] | None = None,
) -> list[int]:
    """Return a bin ID for each item, starting from ``initial_assignments`` unless best fit uses fewer bins."""
    best_fit = best_fit_decreasing(sizes, capacity)
    if initial_assignments is None or len(set(best_fit)) < len(
        set(initial_assignments)
    ):
        initial_assignments = best_fit
    return SwapSearch(sizes, capacity, initial_assignments).run()


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[int]:
    """Assign each item, largest first, to the fullest bin that fits it, and return each item's bin ID."""
    assignments, n_bins = [0] * len(sizes), 0
    open_bins: list[tuple[int, int]] = []
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        idx = bisect_left(open_bins, (sizes[item], 0))
        free_capacity, assignments[item] = (
            open_bins.pop(idx) if idx < len(open_bins) else (capacity, n_bins)
        )
        n_bins = max(n_bins, assignments[item] + 1)
        if free_capacity > sizes[item]:
            insort(open_bins, (free_capacity - sizes[item], assignments[item]))
    return assignments


class SwapSearch:
    """Local search that improves a packing in place. A *lot* is a swap candidate: one or two items from one bin."""

    def __init__(self, sizes: Sequence[int], capacity: int, assignments: Sequence[int]):
        self._sizes = sizes
        self._capacity = capacity
        self._bin_of = list(assignments)
        self._items: dict[int, list[int]] = {bin_id: [] for bin_id in assignments}
        self._fill = dict.fromkeys(self._items, 0)
        for item, bin_id in enumerate(assignments):
            self._items[bin_id].append(item)
            self._fill[bin_id] += sizes[item]

    def run(self) -> list[int]:
        """Search until no swap increases the sum of squared loads, and return each item's bin ID."""
        while self._sweep():
            pass
        return self._bin_of

    def _underfull(self) -> list[int]:
        return [
            bin_id for bin_id, load in self._fill.items() if 0 < load < self._capacity
        ]

    def _sweep(self) -> bool:
        """Apply improving swaps to each underfull bin, fullest first, and return whether any were applied."""
        target_bins = sorted(self._underfull(), key=self._fill.get, reverse=True)
        improved = False
        candidates = sorted(
            candidate for bin_id in target_bins for candidate in self._lots(bin_id)
        )
        loads = [load for load, _ in candidates]
        for target_bin in target_bins:
            while swap := self._best_exchange(target_bin, candidates, loads):
                outgoing, incoming = swap
                self._move(outgoing, self._bin_of[incoming[0]])
                self._move(incoming, target_bin)
                improved = True
        return improved

    def _lots(self, bin_id: int) -> Iterator[tuple[int, tuple[int, ...]]]:
        """Yield the bin's ``(size, items)`` candidates: one item per distinct size and one pair per combined size."""
        by_size: dict[int, list[int]] = {}
        for item in self._items[bin_id]:
            by_size.setdefault(self._sizes[item], []).append(item)
        pairs = combinations(
            [item for group in by_size.values() for item in group[:2]], 2
        )
        yield from ((size, (group[0],)) for size, group in by_size.items())
        yield from {self._sizes[a] + self._sizes[b]: (a, b) for a, b in pairs}.items()

    def _best_exchange(
        self, target_bin: int, candidates: list[tuple], loads: list[int]
    ) -> tuple | None:
        """Return the improving ``(outgoing, incoming)`` swap that adds the most load to the target bin, or None."""
        target_load = self._fill[target_bin]
        best_swap = None
        best_gain = 0
        free_capacity = self._capacity - target_load
        for outgoing_load, outgoing in (
            [(0, ()), *self._lots(target_bin)] if target_load and free_capacity else []
        ):
            for idx in range(
                bisect_right(loads, outgoing_load + free_capacity) - 1, -1, -1
            ):
                gain = loads[idx] - outgoing_load
                incoming = candidates[idx][1]
                if gain <= best_gain:
                    break
                source_bin = self._bin_of[incoming[0]]
                is_valid = (
                    source_bin == self._bin_of[incoming[-1]]
                    and source_bin != target_bin
                )
                if (
                    is_valid
                    and len(outgoing) + len(incoming) <= 3
                    and self._fill[source_bin] < target_load + gain
                ):
                    best_swap, best_gain = (outgoing, incoming), gain
        return best_swap

    def _move(self, items: tuple[int, ...], target_bin: int) -> None:
        for item in items:
            source_bin, self._bin_of[item] = self._bin_of[item], target_bin
            self._items[source_bin].remove(item)
            self._items[target_bin].append(item)
            self._fill[source_bin] -= self._sizes[item]
            self._fill[target_bin] += self._sizes[item]
