"""Best-fit decreasing bin packing over a histogram of item lengths.

Items of equal length are interchangeable, as are bins with equal remaining capacity, so both are
processed in batches. This produces the same packing as placing items one at a time, at a cost that
depends only on the bin capacity.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple


class BinRange(NamedTuple):
    """``count`` consecutive bins starting at ``first``, each with remaining capacity ``room``."""

    room: int
    first: int
    count: int


class Placement(NamedTuple):
    """An assignment of consecutive equal-length items to consecutive bins.

    Assigns ``items`` items starting at ``first_item`` to bins starting at ``first_bin``, with
    ``per_bin`` items in each. ``filled`` is the capacity already used in each of these bins.
    """

    length: int
    first_item: int
    items: int
    first_bin: int
    per_bin: int
    filled: int


class CapacitySegmentTree:
    """A segment tree over remaining capacities. Each node stores the maximum in its subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._runs: list[list[BinRange]] = [[] for _ in range(capacity + 1)]

    def add(self, bins: BinRange) -> None:
        """Insert a range of available bins, ignoring empty ranges and full bins."""
        if bins.room and bins.count:
            self._runs[bins.room].append(bins)
            self._refresh(bins.room)

    def take_tightest(self, length: int) -> BinRange | None:
        """Pop a bin range with the smallest remaining capacity that fits ``length``, if any."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        bins = self._runs[node - self._leaves].pop()
        self._refresh(bins.room)
        return bins

    def _refresh(self, remaining_capacity: int) -> None:
        node = self._leaves + remaining_capacity
        self._most_room[node] = (
            remaining_capacity if self._runs[remaining_capacity] else 0
        )
        while node := node // 2:
            self._most_room[node] = max(self._most_room[2 * node : 2 * node + 2])


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Pack ``histogram[length]`` items of each length, indexed in descending order of length.

    Each length adds at most three bin ranges, and a bin holds fewer than ``sqrt(2 * capacity)``
    distinct lengths. Their product bounds the number of placements, regardless of the item count.
    """
    open_bins = CapacitySegmentTree(capacity)
    next_item = next_bin = 0
    for length, remaining_items in sorted(histogram.items(), reverse=True):
        while remaining_items:
            bins = open_bins.take_tightest(length)
            if bins is None:
                bins = BinRange(
                    capacity, next_bin, -(-remaining_items // (capacity // length))
                )
                next_bin += bins.count
            per_bin = min(bins.room // length, remaining_items)
            bins_used = min(bins.count, remaining_items // per_bin)
            num_items = bins_used * per_bin
            yield Placement(
                length, next_item, num_items, bins.first, per_bin, capacity - bins.room
            )
            open_bins.add(BinRange(bins.room - per_bin * length, bins.first, bins_used))
            open_bins.add(
                BinRange(bins.room, bins.first + bins_used, bins.count - bins_used)
            )
            next_item += num_items
            remaining_items -= num_items
