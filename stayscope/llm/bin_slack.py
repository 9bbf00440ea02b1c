"""Minimum bin slack packing (Gupta and Ho, 1999) over a histogram of chunk lengths.

Each window is seeded with the longest remaining chunk, and a subset sum over the other lengths
fills the remaining capacity as tightly as possible. The pattern is then repeated while enough
chunks remain, so the runtime depends on the window capacity rather than the number of chunks.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class PackingPattern(NamedTuple):
    """A window layout with ``copies[length]`` chunks of each length, repeated ``windows`` times."""

    copies: dict[int, int]
    windows: int

    @property
    def load(self) -> int:
        return sum(length * count for length, count in self.copies.items())


class PackingPlan(NamedTuple):
    """Packing patterns (``fillings``) to apply after splitting chunks into ``splits[length]``."""

    splits: dict[int, list[int]]
    fillings: list[PackingPattern]


def plan_packing(
    histogram: Mapping[int, int], capacity: int, max_padding: float
) -> PackingPlan:
    """Build a plan whose average padding ratio, excluding one window, is at most ``max_padding``.

    Chunks are split only if needed to meet the limit. In that case, lengths in underfilled windows
    are split at a power of two, which yields complementary lengths, and the plan is recomputed.
    """
    if not 0 <= max_padding < 1:
        raise ValueError("max_padding must be at least 0 and below 1")
    splits = {length: [length] for length in histogram}
    while True:
        length_counts = Counter()
        for length, parts in splits.items():
            for part in parts:
                length_counts[part] += histogram[length]
        patterns = list(generate_packing_patterns(length_counts, capacity))
        min_load = capacity * (1 - max_padding)
        max_windows = math.ceil(sum(p.load * p.windows for p in patterns) / min_load)
        lengths_to_split = {
            part for p in patterns if p.load < min_load for part in p.copies
        } - {1}
        if not lengths_to_split or sum(p.windows for p in patterns) <= max_windows:
            return PackingPlan(
                {length: parts for length, parts in splits.items() if len(parts) > 1},
                patterns,
            )
        new_splits = {part: _split_at_power_of_two(part) for part in lengths_to_split}
        splits = {
            length: [
                subpart for part in parts for subpart in new_splits.get(part, [part])
            ]
            for length, parts in splits.items()
        }


def _split_at_power_of_two(length: int) -> list[int]:
    power_of_two = 1 << (length - 1).bit_length() - 1
    return [power_of_two, length - power_of_two]


def generate_packing_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Yield patterns that together pack exactly ``histogram[length]`` chunks of each length."""
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every length must be from 1 to {capacity}")
    remaining = {
        length: count
        for length, count in sorted(histogram.items(), reverse=True)
        if count
    }
    while remaining:
        longest = next(iter(remaining))
        copies = solve_subset_sum(
            remaining | {longest: remaining[longest] - 1}, capacity - longest
        )
        copies[longest] += 1
        n_windows = min(remaining[length] // count for length, count in copies.items())
        for length, count in copies.items():
            remaining[length] -= n_windows * count
            if not remaining[length]:
                del remaining[length]
        yield PackingPattern(dict(sorted(copies.items(), reverse=True)), n_windows)


def solve_subset_sum(length_counts: Mapping[int, int], capacity: int) -> Counter:
    """Return the lengths (a multiset) with the largest sum up to ``capacity``.

    Ties favour earlier lengths. Bit ``s`` of the ``reachable`` bitset is set if a subset of the
    lengths processed so far sums to ``s``.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in length_counts.items():
        if reachable >> capacity:
            break
        if length <= capacity:
            history.append((length, reachable))
            for _ in range(min(count, capacity // length)):
                reachable |= reachable << length & capacity_mask
    selected = Counter()
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            selected[length] += 1
            total -= length
    return selected
