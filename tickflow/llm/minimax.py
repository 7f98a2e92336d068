"""Partition a long sequence of groups into contiguous shards, minimizing the largest shard.

The minimum capacity is found by binary search with a greedy feasibility check. The sequence stays
in Spark: the search uses a sparse index of boundaries with unexplored gaps between them. Allowing
cuts anywhere in a gap gives a lower bound on the capacity. If real boundaries achieve that bound,
it is optimal; otherwise Spark refines the gaps around the cuts and the search is repeated. The
index therefore grows with the number of shards and only logarithmically with the corpus size.
"""

import operator
from bisect import bisect_left, bisect_right
from collections import defaultdict
from functools import reduce
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, shiftright, when

# The initial index has at least 2**10 cells, and refining a cell splits it into 2**6.
_FIRST_BITS = 10
_ZOOM_BITS = 6

# Refining a gap shifts the later cuts slightly, so this many neighbours are refined with it.
_NEIGHBOURS = 8

# A (shift, prefix) pair covering all offsets for which offset >> shift == prefix.
Cell = tuple[int, int]


def minimax_cuts(boundaries: DataFrame, shards: int) -> list[int]:
    """Return the number of rows before each shard except the first.

    ``boundaries`` is a materialized table with the ``offset`` and cumulative ``rows`` at the end of
    each group; offsets are positive and distinct. Among the cuts that achieve the minimum capacity,
    those close to an even split are chosen so that the last shards are not underfilled.
    """
    total = boundaries.agg(F.max("offset")).first()[0]
    if total is None:
        return [0] * (shards - 1)
    index = _BoundaryIndex(boundaries, total)
    index.explore({(total.bit_length(), 0)}, max(_FIRST_BITS, shards.bit_length() + 2))
    while True:
        capacity = bisect_left(
            range(total + 1),
            True,
            key=lambda size: index.fill(size, shards, True)[-1] == total,
        )
        known_ends = index.fill(capacity, shards, False)
        if known_ends[-1] == total:
            break
        relaxed_ends = index.fill(capacity, shards, True)
        index.explore(index.gaps_around(relaxed_ends + known_ends), _ZOOM_BITS)
    while wide_gaps := index.gaps_over(index.even_share(shards) / 2):
        index.explore(wide_gaps, _ZOOM_BITS)
    return [index.rows[cut] for cut in index.even_cuts(capacity, shards)]


class _BoundaryIndex:
    """Sparse index of known boundaries that maps the start of each unexplored gap to its cell."""

    def __init__(self, boundaries: DataFrame, total: int):
        self._boundaries = boundaries
        self._total = total
        self._gaps: dict[int, Cell] = {}
        self._offsets = [0]
        self.rows = {0: 0}

    def explore(self, cells: set[Cell], bits: int) -> None:
        """Subdivide ``cells`` and collect the first and last boundary of each subcell."""
        by_shift = defaultdict(list)
        for shift, prefix in cells:
            by_shift[shift].append(prefix)
        conditions = {
            shift: shiftright("offset", shift).isin(by_shift[shift])
            for shift in sorted(by_shift)
        }
        subcell_shift = coalesce(
            *(when(cond, max(shift - bits, 0)) for shift, cond in conditions.items())
        )
        selected = self._boundaries.filter(reduce(operator.or_, conditions.values()))
        subcells = selected.withColumn("shift", subcell_shift).groupBy(
            "shift", call_function("shiftright", col("offset"), col("shift"))
        )
        min_max_exprs = [
            agg_fn(name) for agg_fn in (F.min, F.max) for name in ("offset", "rows")
        ]

        self._gaps = {
            start: cell for start, cell in self._gaps.items() if cell not in cells
        }
        for (
            shift,
            prefix,
            count,
            min_offset,
            min_rows,
            max_offset,
            max_rows,
        ) in subcells.agg(F.count("*"), *min_max_exprs).collect():
            self.rows |= {min_offset: min_rows, max_offset: max_rows}
            if count > 2:
                self._gaps[min_offset] = shift, prefix
        self._offsets = sorted(self.rows)

    def fill(self, capacity: int, shards: int, cut_in_gaps: bool) -> list[int]:
        """Greedily fill each shard up to ``capacity`` and return the end offsets."""
        ends, end = [], 0
        for _ in range(shards):
            boundary = self._at_most(end + capacity)
            end = end + capacity if cut_in_gaps and boundary in self._gaps else boundary
            ends.append(end)
        return ends

    def gaps_around(self, offsets: list[int]) -> set[Cell]:
        """Return the unexplored cells at or near ``offsets``."""
        indices = [bisect_right(self._offsets, offset) for offset in offsets]
        neighbours = (
            self._offsets[max(idx - _NEIGHBOURS, 0) : idx + _NEIGHBOURS]
            for idx in indices
        )
        return {
            self._gaps[start]
            for starts in neighbours
            for start in starts
            if start in self._gaps
        }

    def gaps_over(self, size: float) -> set[Cell]:
        """Return the unexplored cells whose gap is larger than ``size``."""
        starts = (start for start, end in pairwise(self._offsets) if end - start > size)
        return {self._gaps[start] for start in starts if start in self._gaps}

    def even_share(self, shards: int) -> float:
        """Return the target shard size after giving each oversized group its own shard."""
        group_sizes = (
            end - start
            for start, end in pairwise(self._offsets)
            if start not in self._gaps
        )
        remaining = self._total
        for size in sorted(group_sizes, reverse=True):
            if size <= remaining / shards:
                break
            remaining, shards = remaining - size, shards - 1
        return max(remaining / shards, 1)

    def even_cuts(self, capacity: int, shards: int) -> list[int]:
        """Choose cuts within a feasible capacity, each closest to an even split of the rest."""
        earliest_cuts = [self._total]
        for _ in range(shards - 1):
            earliest_cuts.append(self._at_least(earliest_cuts[-1] - capacity))
        target_size = self.even_share(shards)
        sizes = [end - start for start, end in pairwise(self._offsets)]
        # Cap oversized groups at the target size, and split the segments between them separately.
        prefix_sums = [0, *accumulate(min(size, target_size) for size in sizes)]
        stops = [
            idx + side
            for idx, size in enumerate(sizes)
            if size > target_size
            for side in (0, 1)
        ]
        cuts, cut, last_idx = [], 0, len(sizes)
        for shards_left in range(shards, 1, -1):
            idx = bisect_left(self._offsets, cut)
            segment_size = (
                prefix_sums[next((stop for stop in stops if stop > idx), last_idx)]
                - prefix_sums[idx]
            )
            segment_shards = max(
                round(
                    shards_left
                    * segment_size
                    / (prefix_sums[last_idx] - prefix_sums[idx] or 1)
                ),
                1,
            )
            target_sum = prefix_sums[idx] + segment_size / segment_shards
            upper = min(bisect_left(prefix_sums, target_sum), last_idx)
            lower_is_closer = (
                upper - 1 > idx
                and target_sum - prefix_sums[upper - 1]
                < prefix_sums[upper] - target_sum
            )
            nearest = self._offsets[upper - lower_is_closer]
            cut = min(
                max(nearest, earliest_cuts[shards_left - 1]),
                self._at_most(cut + capacity),
            )
            cuts.append(cut)
        return cuts

    def _at_most(self, offset: int) -> int:
        return self._offsets[bisect_right(self._offsets, offset) - 1]

    def _at_least(self, offset: int) -> int:
        return self._offsets[bisect_left(self._offsets, offset)]
