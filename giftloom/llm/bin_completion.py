"""Bin packing by bin completion (Korf, 2002 and 2003), starting from a best-fit decreasing solution.

The search fills one bin at a time, starting with the largest remaining item. It tries only undominated completions, in
order of increasing waste, and prunes a branch once its accumulated waste rules out improving on the best known packing.
Sets of item lengths are represented as integer bitsets.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress

import numpy as np

Bin = tuple[int, ...]


def solve_bin_packing(
    lengths: Sequence[int], capacity: int, max_steps: int
) -> list[Bin]:
    """Return an optimal packing, or the best found within ``max_steps``. Never worse than best-fit decreasing."""
    if not all(0 < length <= capacity for length in lengths):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    search = _BinCompletionSearch(lengths, capacity, max_steps)
    with suppress(_StepLimitExceeded):
        search.run()
    search.finish_by_best_fit()
    return search.incumbent


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each item, largest first, to the fullest bin with enough remaining capacity."""
    bins_by_free_space = defaultdict(list)
    free_space_bitset = 0
    for length in sorted(lengths, reverse=True):
        if feasible_bitset := free_space_bitset >> length:
            free_space = length + _lowest_set_bit(feasible_bitset)
            items = bins_by_free_space[free_space].pop()
            free_space_bitset ^= (not bins_by_free_space[free_space]) << free_space
        else:
            free_space, items = capacity, []
        items.append(length)
        bins_by_free_space[free_space - length].append(items)
        free_space_bitset |= 1 << (free_space - length)
    return [tuple(items) for bins in bins_by_free_space.values() for items in bins]


def lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count. Space beside a large item is waste if no small items remain to fill it."""
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    small_sizes = sizes[: (capacity + 1) // 2]
    waste = np.cumsum(
        small_sizes * (counts[capacity - small_sizes] - counts[small_sizes])
    ).max()
    return -int(-(counts @ sizes + waste) // capacity)


class _StepLimitExceeded(Exception):
    """The search exceeded its step limit."""


class _BinCompletionSearch:
    """Depth-first branch and bound. ``path`` holds the bins filled so far; ``stock`` counts unpacked items by length."""

    def __init__(self, lengths: Sequence[int], capacity: int, max_steps: int):
        self.capacity = capacity
        self.steps = max_steps
        self.total = sum(lengths)
        self.incumbent = best_fit_decreasing(lengths, capacity)
        self.floor = lower_bound(lengths, capacity)
        self.stock = Counter(lengths)
        self.present = sum(1 << length for length in set(lengths))
        self.path: list[Bin] = []
        self.waste = 0

    def run(self) -> None:
        stack, max_depth = [self.completions()], 0
        while stack and len(self.incumbent) > self.floor:
            if items := next(stack[-1], None):
                self.path.append(items)
                self.move(items, -1)
                stack.append(self.completions())
                continue
            if len(self.path) > max_depth or not self.present:
                max_depth = len(self.path)
                self.finish_by_best_fit()
            stack.pop()
            if self.path:
                self.move(self.path.pop(), +1)

    def finish_by_best_fit(self) -> None:
        """Pack the remaining items with best-fit decreasing, and update the incumbent if that uses fewer bins."""
        if self.path:
            self.steps -= self.stock.total()
            self.incumbent = min(
                self.incumbent,
                self.path + best_fit_decreasing(self.stock.elements(), self.capacity),
                key=len,
            )

    def move(self, items: Bin, delta: int) -> None:
        self.waste -= delta * (self.capacity - sum(items))
        for length in items:
            self.stock[length] += delta
            self.present = (
                self.present & ~(1 << length) | (self.stock[length] > 0) << length
            )

    def completions(self) -> Iterator[Bin]:
        """Yield undominated bins containing the largest remaining item, by increasing waste and then item count."""
        if not self.present:
            return
        largest = self.present.bit_length() - 1
        smallest = _lowest_set_bit(self.present)
        for waste in range(self.capacity - largest + 1):
            target_sum = self.capacity - largest - waste
            for num_items in range(
                -(-target_sum // largest), target_sum // smallest + 1
            ):
                for completion in self.sums(
                    target_sum, num_items, largest, reserved=largest
                ):
                    if waste > self.spare_room():
                        return
                    if not self.is_dominated(largest, completion, waste):
                        yield largest, *completion
            self.step()
            if waste >= self.spare_room():
                return

    def spare_room(self) -> int:
        """Return the remaining waste budget for a packing with one bin fewer than the incumbent."""
        return (len(self.incumbent) - 1) * self.capacity - self.total - self.waste

    def sums(
        self, target_sum: int, num_items: int, max_length: int, reserved: int
    ) -> Iterator[Bin]:
        """Yield all combinations of ``num_items`` lengths, each at most ``max_length``, that sum to ``target_sum``.

        One item of length ``reserved`` is excluded. The most balanced combinations come first, which saves small items
        for the bins that require them.
        """
        self.step()
        if num_items == 0 or target_sum <= 0:
            yield from [()] * (num_items == target_sum == 0)
            return
        low = -(-target_sum // num_items)
        high = min(
            max_length, target_sum - (num_items - 1) * _lowest_set_bit(self.present)
        )
        candidates = self.present & ((2 << high) - (1 << low)) if low <= high else 0
        while candidates:
            length = _lowest_set_bit(candidates)
            candidates ^= 1 << length
            for num_copies in range(
                min(
                    num_items,
                    target_sum // length,
                    self.stock[length] - (length == reserved),
                ),
                0,
                -1,
            ):
                for rest in self.sums(
                    target_sum - num_copies * length,
                    num_items - num_copies,
                    length - 1,
                    reserved,
                ):
                    yield (length,) * num_copies + rest

    def is_dominated(self, largest: int, completion: Bin, waste: int) -> bool:
        """Return whether an unpacked item could be added to the bin, or replace one or more smaller items in it."""
        used_counts = Counter((largest, *completion))
        unpacked = self.present & ~sum(
            1 << length
            for length in used_counts
            if used_counts[length] == self.stock[length]
        )
        single_item_sums = multi_item_sums = 0
        for length in completion:
            multi_item_sums |= (multi_item_sums | single_item_sums) << length
            single_item_sums |= 1 << length
        return bool(
            unpacked
            & (
                _dilate_bitset(multi_item_sums, waste + 1)
                | _dilate_bitset((single_item_sums | 1) << 1, waste)
            )
        )

    def step(self) -> None:
        self.steps -= 1
        if self.steps < 0:
            raise _StepLimitExceeded


def _lowest_set_bit(bitset: int) -> int:
    return (bitset & -bitset).bit_length() - 1


def _dilate_bitset(bitset: int, width: int) -> int:
    """Expand each set bit into a run of ``width`` bits starting at its position."""
    run_length = 1
    while run_length < width:
        bitset |= bitset << min(run_length, width - run_length)
        run_length *= 2
    return bitset if width else 0
