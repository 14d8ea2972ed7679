"""Bin packing using bin completion (Korf, AAAI 2002), seeded with best-fit decreasing.

The branch-and-bound search opens one bin at a time with the largest remaining item and branches on
its undominated completions, fullest first. Using fewer bins than the incumbent solution limits the
total wasted space, so a branch is pruned as soon as it would exceed that limit.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, compress

Bin = tuple[int, ...]

# Search budget: base steps plus steps per item. Once exhausted, the best packing so far is returned.
_BASE_STEPS = 200_000
_STEPS_PER_SIZE = 30


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Pack items in descending size order, placing each in the bin with the tightest fit."""
    bins, bins_by_free_space = [], defaultdict(list)
    # Bit r is set while some bin has exactly r units of free space.
    free_space_mask = 1 << capacity
    for size in sorted(sizes, reverse=True):
        fit_mask = free_space_mask >> size
        free_space = size + (fit_mask & -fit_mask).bit_length() - 1
        if free_space == capacity:
            bins.append(target_bin := [])
        else:
            target_bin = bins_by_free_space[free_space].pop()
            free_space_mask ^= (not bins_by_free_space[free_space]) << free_space
        target_bin.append(size)
        bins_by_free_space[free_space - size].append(target_bin)
        free_space_mask |= 1 << (free_space - size)
    return [tuple(sizes) for sizes in bins]


def lower_bound(sizes: Iterable[int], capacity: int) -> int:
    """Return a lower bound on the bin count, letting items split across gaps they fit in whole."""
    gap_volume = [0] * (capacity + 1)
    item_volume = [0] * (capacity + 1)
    num_large_items = 0
    for size in sizes:
        if 2 * size > capacity:
            num_large_items += 1
            gap_volume[capacity - size] += capacity - size
        else:
            item_volume[size] += size
    overflow = max(
        accumulate(
            a - b for a, b in zip(item_volume[::-1], gap_volume[::-1], strict=True)
        )
    )
    return num_large_items + (overflow + capacity - 1) // capacity


def complete_bins(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Pack all items into bins. Each size must be between 1 and `capacity`.

    The result never uses more bins than best-fit decreasing, and is optimal if the search finishes
    within its step budget.
    """
    incumbent = best_fit_decreasing(sizes, capacity)
    min_bins = lower_bound(sizes, capacity)
    search = _BinCompletionSearch(sizes, capacity)
    search.slack = (len(incumbent) - 1) * capacity - sum(sizes)
    current_bins, branch_stack = [], []
    while len(incumbent) > min_bins and search.steps_left > 0:
        if search.in_stock:
            branch_stack.append(search.completions())
        else:
            search.slack -= (len(incumbent) - len(current_bins)) * capacity
            incumbent = list(current_bins)
        while branch_stack and (completed_bin := next(branch_stack[-1], None)) is None:
            branch_stack.pop()
        if not branch_stack:
            break
        current_bins[len(branch_stack) - 1 :] = [completed_bin]
    return incumbent


class _BinCompletionSearch:
    """Search state: the unpacked items and the remaining budget for wasted space (`slack`)."""

    def __init__(self, sizes: Sequence[int], capacity: int):
        self.capacity = capacity
        self.counts = [0] * (capacity + 1)
        # Sets of sizes and of subset sums are stored as integer bitsets.
        self.in_stock = 0
        self.slack = 0
        self.steps_left = _BASE_STEPS + _STEPS_PER_SIZE * len(sizes)
        self._add(sizes, 1)

    def completions(self) -> Iterator[Bin]:
        """Yield each undominated bin with the largest item, reserving its items until resumed."""
        largest = self.in_stock.bit_length() - 1
        free_space = self.capacity - largest
        self._add([largest], -1)
        for completion in self._fillings(free_space):
            waste = free_space - sum(completion)
            if waste > self.slack:
                break
            self._add(completion, -1)
            if not self._is_dominated(completion, waste):
                self.slack -= waste
                yield largest, *completion
                self.slack += waste
            self._add(completion, 1)
        self._add([largest], 1)

    def _fillings(self, free_space: int) -> Iterator[Bin]:
        """Yield subsets of the unpacked items that fit in `free_space`, largest total first."""
        if self.counts[free_space]:
            # A single item that fits exactly dominates every other completion.
            yield (free_space,)
            return
        subset_sums = self._attainable(free_space)
        for total in _iter_set_bits_descending(subset_sums):
            yield from self._selections(total, total, subset_sums, {})

    def _attainable(self, free_space: int) -> int:
        subset_sums, full_mask = 1, (2 << free_space) - 1
        for size in compress(range(free_space + 1), self.counts):
            if subset_sums >> size == full_mask >> size:
                break
            for _ in range(min(self.counts[size], free_space // size)):
                subset_sums |= subset_sums << size & full_mask
        self.steps_left -= free_space // 32
        return subset_sums

    def _selections(
        self, total: int, max_size: int, subset_sums: int, failure_cache: dict[int, int]
    ) -> Iterator[Bin]:
        """Yield subsets that sum to `total` with no item above `max_size`, largest items first."""
        if not total:
            yield ()
            return
        max_size = min(max_size, total)
        if not subset_sums >> total & 1 or max_size <= failure_cache.get(total, 0):
            return
        found = False
        for size in _iter_set_bits_descending(self.in_stock & (2 << max_size) - 1):
            for count in range(min(self.counts[size], total // size), 0, -1):
                self.steps_left -= 1
                if self.steps_left <= 0:
                    return
                for rest in self._selections(
                    total - count * size, size - 1, subset_sums, failure_cache
                ):
                    found = True
                    yield (size,) * count + rest
        if not found:
            failure_cache[total] = max_size

    def _is_dominated(self, completion: Bin, waste: int) -> bool:
        """Return whether an unpacked item could be added or replace one or more smaller items."""
        single_sizes = multi_item_sums = 0
        for size in completion:
            multi_item_sums |= (single_sizes | multi_item_sums) << size
            single_sizes |= 1 << size
        improving_sizes = (1 | single_sizes | multi_item_sums) << 1 if waste else 0
        covered = 1
        while covered < waste:
            improving_sizes |= improving_sizes << min(covered, waste - covered)
            covered *= 2
        return bool((improving_sizes | multi_item_sums) & self.in_stock)

    def _add(self, sizes: Iterable[int], delta: int) -> None:
        for size in sizes:
            was_absent = not self.counts[size]
            self.counts[size] += delta
            if was_absent or not self.counts[size]:
                self.in_stock ^= 1 << size


def _iter_set_bits_descending(bits: int) -> Iterator[int]:
    while bits:
        highest = bits.bit_length() - 1
        bits ^= 1 << highest
        yield highest
