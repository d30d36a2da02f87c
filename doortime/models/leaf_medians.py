"""Exact median residual per tree leaf, computed from bounded-size histograms that can be merged across tasks.

A coarse histogram gives each leaf a bracket that probably contains its median. The next pass splits the bracket into
fine cells (histogram bins), plus an underflow and an overflow cell, and records the count, minimum and maximum of each.
This determines the median unless it lies strictly inside a cell with several distinct values, in which case that cell
becomes the bracket for another pass.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

N_COARSE_BINS = 512
# Only non-empty cells are stored. At this resolution, one pass usually resolves a leaf with millions of rows.
FINE_CELLS = 2**16


@dataclass(frozen=True, eq=False)
class Brackets:
    """The search interval for each leaf's median residual. Once ``low`` equals ``high``, that value is the median."""

    low: np.ndarray
    high: np.ndarray
    n_cells: int

    @classmethod
    def from_coarse_counts(cls, counts: np.ndarray, bound: float) -> "Brackets":
        """Bracket the bins of the middle values, padded by one bin per side as the residuals have since changed."""
        cumulative = counts.cumsum(axis=1)
        n_rows = cumulative[:, -1:]
        bin_width = 2 * bound / N_COARSE_BINS
        lower, upper = (
            (cumulative > rank).argmax(axis=1)
            for rank in ((n_rows - 1) // 2, n_rows // 2)
        )
        return cls(
            (lower - 1) * bin_width - bound, (upper + 2) * bin_width - bound, FINE_CELLS
        )

    @property
    def middle(self) -> np.ndarray:
        return self.low / 2 + self.high / 2

    @property
    def is_settled(self) -> bool:
        return np.array_equal(self.low, self.high)

    def count(self, leaf: np.ndarray, residual: np.ndarray) -> "Cells":
        """Return the non-empty cells for a block of rows. A leaf's cell 0 is underflow; its last cell is overflow."""
        low = self.low.take(leaf)
        high = self.high.take(leaf)
        is_below = residual < low
        is_above = residual > high
        region = 3 * leaf + 1 + is_above - is_below
        counts = np.bincount(region, minlength=3 * len(self.low))
        mins = np.full(len(counts), np.inf)
        maxs = np.full(len(counts), -np.inf)
        np.minimum.at(mins, region, residual)
        np.maximum.at(maxs, region, residual)
        counts[1::3] = 0
        outer_regions = np.flatnonzero(counts)
        outer_keys = outer_regions // 3 * (
            self.n_cells + 2
        ) + outer_regions % 3 // 2 * (self.n_cells + 1)

        inside = np.flatnonzero(is_below == is_above)
        value = residual[inside]
        width = high[inside] - low[inside]
        cell = (
            (value - low[inside]) / np.where(width > 0, width, 1) * (self.n_cells - 1)
        ).astype(np.int64)
        inner = Cells(
            leaf[inside] * (self.n_cells + 2) + 1 + cell,
            np.ones(len(inside), np.int64),
            value,
            value,
        )
        return (
            Cells(
                outer_keys,
                counts[outer_regions],
                mins[outer_regions],
                maxs[outer_regions],
            )
            + inner
        )

    def narrowed(self, cells: "Cells") -> "Brackets":
        """Narrow the brackets using the merged ``cells`` of all rows. Every leaf must have at least one row."""
        ends = cells.n.cumsum()
        leaves = cells.keys // (self.n_cells + 2)
        leaf_ends = ends[np.flatnonzero(np.diff(leaves, append=-1))]
        twice_median_rank = np.concatenate([[0], leaf_ends[:-1]]) + leaf_ends - 1
        ranks = np.stack([twice_median_rank // 2, (twice_median_rank + 1) // 2])
        cell = np.searchsorted(ends, ranks, side="right")
        mins = cells.least[cell]
        maxs = cells.greatest[cell]
        is_first = ranks == ends[cell] - cells.n[cell]
        is_last = ranks == ends[cell] - 1
        is_exact = (is_first | is_last | (mins == maxs)).all(axis=0)
        median = (np.where(is_first, mins, maxs) / 2).sum(axis=0)
        return Brackets(
            np.where(is_exact, median, mins[0]),
            np.where(is_exact, median, maxs[1]),
            self.n_cells,
        )


@dataclass(frozen=True, eq=False)
class Cells:
    """Sparse histogram of residuals, sorted by leaf and value.

    Each non-empty cell has a row count ``n``, a minimum ``least`` and a maximum ``greatest``.
    """

    keys: np.ndarray
    n: np.ndarray
    least: np.ndarray
    greatest: np.ndarray

    @classmethod
    def pooled(cls, parts: Sequence["Cells"]) -> "Cells":
        keys, counts, mins, maxs = map(
            np.concatenate, zip(*((p.keys, p.n, p.least, p.greatest) for p in parts))
        )
        order = np.argsort(keys, kind="stable")
        group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        extrema = np.minimum.reduceat(mins[order], group_starts), np.maximum.reduceat(
            maxs[order], group_starts
        )
        return cls(
            keys[order][group_starts],
            np.add.reduceat(counts[order], group_starts),
            *extrema
        )

    def __add__(self, other: "Cells") -> "Cells":
        return Cells.pooled([self, other])


def coarse_histogram(
    leaf: np.ndarray, n_leaves: int, residual: np.ndarray, bound: float
) -> np.ndarray:
    """Count each leaf's rows in equal-width bins from ``-bound`` to ``bound``, clipping outliers to the edge bins."""
    bin_index = np.clip(
        (residual / bound + 1) * (N_COARSE_BINS / 2), 0, N_COARSE_BINS - 1
    ).astype(np.intp)
    return np.bincount(
        leaf * N_COARSE_BINS + bin_index, minlength=n_leaves * N_COARSE_BINS
    ).reshape(n_leaves, -1)
