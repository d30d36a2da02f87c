"""Profile the numeric columns of every split's training rows in a single pass.

Each fold gets a histogram over a fixed grid. The histograms are mergeable, so each split's moments and
bin edges can be derived without another scan, no matter how many splits share a fold.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doortime.functions import numbers
from doortime.operators.quantiles import MEDIAN, grid_cell_expr, refine_quantile_bins
from doortime.operators.splits import Splits
from doortime.sources.tables import dataframe_from_rows

_SPAN_SCHEMA = "split int, feature int, cell bigint, total bigint, before bigint, n bigint, low double, high double"


class ValueBin(NamedTuple):
    """A histogram bin holding ``n`` of ``total`` values in ``[low, high]``; ``before`` counts the smaller values."""

    cell: int
    total: int
    before: int
    n: int
    low: float
    high: float


@dataclass(frozen=True, eq=False)
class Distribution:
    """Histogram of one column in one split: the sorted non-empty grid ``cells``, each with its count, min and max."""

    cells: np.ndarray
    counts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    n_null: int
    mean: float | None
    squared_deviations: float

    @property
    def n(self) -> int:
        return int(self.counts.sum())

    @property
    def n_rows(self) -> int:
        return self.n + self.n_null

    @property
    def min(self) -> float | None:
        return float(self.lows[0]) if self.n else None

    @property
    def max(self) -> float | None:
        return float(self.highs[-1]) if self.n else None

    @property
    def sample_std(self) -> float | None:
        return math.sqrt(self.squared_deviations / (self.n - 1)) if self.n > 1 else None

    def mean_and_std(self, fill: float = 0.0) -> tuple[float, float]:
        """Return the mean and population standard deviation after imputing nulls with ``fill``."""
        if not self.n:
            return fill, 0.0
        delta = fill - self.mean
        null_fraction = self.n_null / self.n_rows
        squared_deviations = (
            self.squared_deviations + self.n * null_fraction * delta * delta
        )
        return self.mean + delta * null_fraction, math.sqrt(
            squared_deviations / self.n_rows
        )

    def bin_edges(self, max_bins: int) -> np.ndarray:
        """Return thresholds that split the values into at most ``max_bins`` bins of roughly equal frequency."""
        last_cells = np.arange(len(self.cells) - 1)
        if len(self.cells) > max_bins:
            quantile_cells = np.searchsorted(
                self.counts.cumsum(), self.n * np.arange(1, max_bins) / max_bins
            )
            last_cells = np.unique(np.minimum(quantile_cells, last_cells[-1]))
        return self.highs[last_cells] / 2 + self.lows[last_cells + 1] / 2

    def middle_spans(self) -> list[ValueBin]:
        """Return the one or two bins containing the middle values that determine the median."""
        cum_counts = self.counts.cumsum()
        median_indices = (
            np.unique(
                np.searchsorted(
                    cum_counts, [(self.n - 1) // 2, self.n // 2], side="right"
                )
            )
            if self.n
            else ()
        )
        return [
            ValueBin(
                self.cells[i],
                self.n,
                cum_counts[i] - self.counts[i],
                self.counts[i],
                self.lows[i],
                self.highs[i],
            )
            for i in median_indices
        ]


class Profile:
    """Column distributions per split, exposed as ``distributions[split][column]``.

    ``rows`` must have a ``fold`` column. ``columns`` are SQL expressions that evaluate to finite doubles or null.
    """

    def __init__(self, rows: DataFrame, columns: Sequence[str], splits: Splits):
        self._rows = rows
        self._columns = columns
        self._splits = splits
        values = rows.selectExpr(
            "fold", f"posexplode(array({', '.join(columns)})) AS (feature, value)"
        )
        histograms = values.groupBy(
            "fold", "feature", F.expr(f"{grid_cell_expr('value')} AS cell")
        ).agg(
            F.expr("count(*) AS n"),
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
            F.expr("avg(value) AS centre"),
            F.expr("var_pop(value) AS variance"),
        )
        # Safe to collect: a column has at most 128 cells per doubling of its values, regardless of row count.
        cells = histograms.toArrow().to_pandas().sort_values(["cell", "fold"])
        per_column = [
            cells[cells.feature == column_idx] for column_idx in range(len(columns))
        ]
        self.distributions = [
            [_merge_fold_distributions(pdf[pdf.fold.isin(folds)]) for pdf in per_column]
            for folds in splits
        ]

    def medians(self) -> list[list[float | None]]:
        """Return exact medians by split and column. A second pass refines only the bins of unresolved medians."""
        medians: list[list[float | None]] = [
            [None] * len(self._columns) for _ in self._splits
        ]
        unresolved = {}
        for split, distributions in enumerate(self.distributions):
            for column_idx, distribution in enumerate(distributions):
                bins = distribution.middle_spans()
                if any(b.low < b.high for b in bins):
                    unresolved[split, column_idx] = bins
                elif bins:
                    medians[split][column_idx] = float(
                        bins[0].low / 2 + bins[-1].low / 2
                    )
        for row in self._resolved(unresolved).collect() if unresolved else ():
            medians[row.split][row.feature] = row.median
        return medians

    def _resolved(
        self, unresolved: Mapping[tuple[int, int], Sequence[ValueBin]]
    ) -> DataFrame:
        spark = self._rows.sparkSession
        flat_bins = [
            (split, column_idx, b)
            for (split, column_idx), bins in unresolved.items()
            for b in bins
        ]
        candidate_exprs = []
        for column_idx, column in enumerate(self._columns):
            if bins := [b for _, idx, b in flat_bins if idx == column_idx]:
                low = numbers.double(min(b.low for b in bins))
                high = numbers.double(max(b.high for b in bins))
                value = f"IF({column} BETWEEN {low} AND {high}, {column}, NULL)"
                candidate_exprs.append(
                    f"struct({column_idx} AS feature, {value} AS value)"
                )
        values = self._rows.selectExpr(
            "fold", f"inline(array({', '.join(candidate_exprs)}))"
        ).where("value IS NOT NULL")
        fold_split_pairs = (
            (fold, split) for split, folds in enumerate(self._splits) for fold in folds
        )
        values = values.join(
            dataframe_from_rows(spark, fold_split_pairs, "fold int, split int"), "fold"
        )
        values = values.selectExpr(
            "split",
            "feature",
            "value",
            "1L AS weight",
            f"{grid_cell_expr('value')} AS cell",
        )
        bins_df = dataframe_from_rows(
            spark,
            ((split, column_idx, *b) for split, column_idx, b in flat_bins),
            _SPAN_SCHEMA,
        )
        return refine_quantile_bins(
            values,
            bins_df,
            max(b.n for *_, b in flat_bins),
            ["split", "feature"],
            MEDIAN,
        )


def _merge_fold_distributions(fold_cells: pd.DataFrame) -> Distribution:
    """Merge the per-fold histograms of one column. ``fold_cells`` must be sorted by cell."""
    is_not_null = fold_cells.cell.notna().to_numpy()
    names = ("cell", "n", "low", "high", "centre", "variance")
    cell, n, low, high, cell_mean, variance = (
        fold_cells[name].to_numpy()[is_not_null] for name in names
    )
    cells, starts = np.unique(cell.astype(np.int64), return_index=True)
    if not len(cells):
        mean, squared_deviations = None, 0.0
    elif low.min() == high.max():
        mean, squared_deviations = float(low[0]), 0.0
    else:
        mean = float(np.average(cell_mean, weights=n))
        squared_deviations = float(np.sum(n * (variance + (cell_mean - mean) ** 2)))
    merged = (
        np.add.reduceat(n, starts),
        np.minimum.reduceat(low, starts),
        np.maximum.reduceat(high, starts),
    )
    return Distribution(
        cells, *merged, int(fold_cells.n.sum() - n.sum()), mean, squared_deviations
    )
