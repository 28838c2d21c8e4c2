"""Best-fit-decreasing bin packing, with the open bins in a balanced search tree.

The packing depends only on item sizes, so it runs on a histogram. A bin that has just received an
item is still the best fit for the next item of that size, so all that fit are assigned in one step.
The result matches placing items one by one, at a cost that scales with the number of distinct sizes.
"""

import random
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

# (size, item count) pairs, sorted by size in descending order.
Histogram = Sequence[tuple[int, int]]

# Item count per size for one bin.
BinContents = Counter[int]


@dataclass(slots=True)
class _Bin:
    """A treap node, keyed on free capacity (``room``) and heap-ordered by random ``priority``."""

    number: int
    room: int
    priority: float
    tighter: "_Bin | None" = None
    roomier: "_Bin | None" = None


def _split(tree: _Bin | None, min_free: int) -> tuple[_Bin | None, _Bin | None]:
    """Split the treap into bins with free capacity below ``min_free`` and all other bins."""
    if tree is None:
        return None, None
    if tree.room < min_free:
        tree.roomier, right = _split(tree.roomier, min_free)
        return tree, right
    left, tree.tighter = _split(tree.tighter, min_free)
    return left, tree


def _join(left: _Bin | None, right: _Bin | None) -> _Bin | None:
    if left is None or right is None:
        return left or right
    if left.priority > right.priority:
        left.roomier = _join(left.roomier, right)
        return left
    right.tighter = _join(left, right.tighter)
    return right


def _pop_best_fit(tree: _Bin) -> tuple[_Bin, _Bin | None]:
    if tree.tighter is None:
        rest, tree.roomier = tree.roomier, None
        return tree, rest
    best_fit, tree.tighter = _pop_best_fit(tree.tighter)
    return best_fit, tree


def load(content: BinContents) -> int:
    return sum(size * count for size, count in content.items())


def pack(histogram: Histogram, capacity: int) -> list[BinContents]:
    """Pack items into bins, returned in creation order. An oversized item gets its own bin."""
    rng, tree, bins = random.Random(0), None, []
    for size, remaining in histogram:
        while remaining:
            too_full, candidates = _split(tree, size)
            if candidates:
                target, candidates = _pop_best_fit(candidates)
            else:
                target = _Bin(len(bins), capacity, rng.random())
                bins.append(Counter())
            placed = min(remaining, max(target.room // size, 1))
            bins[target.number][size] += placed
            target.room, remaining = target.room - placed * size, remaining - placed
            tree = _join(too_full, candidates)
            if target.room >= histogram[-1][0]:
                left, right = _split(tree, target.room)
                tree = _join(_join(left, target), right)
    return bins


def find_min_capacity(histogram: Histogram, bins: int) -> int:
    """Find a capacity at which ``pack`` needs at most ``bins``, by exponential and binary search.

    Items larger than the average bin load get their own bins, so the search starts from the
    average load of the remaining items. The step size is 1/10,000 of that average.
    """
    remaining_load = sum(size * count for size, count in histogram)
    remaining_bins = bins
    for size, count in histogram:
        if size * remaining_bins > remaining_load:
            remaining_load = remaining_load - size * count
            remaining_bins = remaining_bins - count
    avg_load = max(1, -(-remaining_load // remaining_bins))
    step = max(1, avg_load // 10_000)

    def is_feasible(num_steps: int) -> bool:
        return len(pack(histogram, avg_load + num_steps * step)) <= bins

    low = high = 0
    while not is_feasible(high):
        low, high = high + 1, 2 * high + 1
    return avg_load + step * bisect_left(range(high), True, lo=low, key=is_feasible)


def rebalance_bins(bins: Sequence[BinContents]) -> None:
    """Move items from the most loaded bins to the least loaded while that narrows their gap.

    Afterwards, no bin exceeds the minimum load by more than its own smallest item. The minimum
    load never decreases, so a bin with no movable items does not need to be revisited.
    """
    by_load = sorted((load(content), index) for index, content in enumerate(bins))
    while len(by_load) > 1:
        (max_load, source), (min_load, target) = by_load.pop(), by_load[0]
        if moved := _transfer_items(bins[source], bins[target], max_load - min_load):
            del by_load[0]
            insort(by_load, (max_load - moved, source))
            insort(by_load, (min_load + moved, target))


def _transfer_items(source: BinContents, target: BinContents, gap: int) -> int:
    """Move up to half the gap, largest items first, or else one item smaller than the gap."""
    sizes, moved = sorted(source), 0
    limit = max(gap // 2, sizes[0]) if sizes and sizes[0] < gap else 0
    for size in reversed(sizes[: bisect_right(sizes, limit)]):
        if count := min(source[size], (limit - moved) // size):
            source[size] -= count
            target[size] += count
            moved += count * size
            if not source[size]:
                del source[size]
    return moved


def pack_evenly(histogram: Histogram, bins: int) -> list[BinContents]:
    """Pack into exactly ``bins`` bins at the minimum feasible capacity, then rebalance them."""
    packed = pack(histogram, find_min_capacity(histogram, bins))
    packed += [Counter() for _ in range(bins - len(packed))]
    rebalance_bins(packed)
    return packed
