"""NumPy routines for gradient boosting: build histograms over blocks of rows and choose splits from the merged result.

Input is a ``[feature, row]`` matrix of bin indices, where bin 0 means "missing". ``bin_counts`` holds the number of
bins for each feature.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from doortime.models.routing import TreeRouter

MAX_BLOCK_ROWS = 2**16

# Each row's weight is _ROW_WEIGHT plus the sign of its residual, so one weighted sum encodes both the row count and
# the sum of signs. This is exact for up to 2**30 rows.
_ROW_WEIGHT = 2**32

# Maximum number of leaf combinations (cells) for trees that share a joint histogram.
_MAX_GROUP_CELLS = 64
# Default limit on the number of bin combinations for features that share a joint histogram.
_JOINT_BINS = 128
# Larger inputs justify larger tables: allow one entry per _ROWS_PER_SUM rows, capped to fit in the CPU cache.
_ROWS_PER_SUM, _MAX_TABLE_SUMS = 32, 2**16
# Filtering out a cell's rows is only worthwhile when it holds more than this fraction of a block.
_MIN_SKIPPED_SHARE = 0.35

# Pseudo-count that shrinks each category's mean gradient toward zero, which regularises rare categories.
_LEVEL_SMOOTHING = 10


@dataclass(frozen=True, eq=False)
class Tree:
    """A decision tree stored as a list of splits. Split ``i`` moves rows from leaf ``parents[i]`` to leaf ``i + 1``.

    ``moving`` is a packed bitmask with one bit per bin of each split's feature, set if that bin goes to the new leaf.
    """

    parents: tuple[int, ...] = ()
    features: tuple[int, ...] = ()
    moving: np.ndarray | None = None
    depth: int = 0
    values: np.ndarray | None = None

    @property
    def n_leaves(self) -> int:
        return len(self.parents) + 1

    def moving_bins(self, bin_counts: np.ndarray) -> np.ndarray:
        n_bits = bin_counts.take(self.features).sum() if self.parents else 0
        return (
            np.unpackbits(self.moving, count=n_bits).view(bool)
            if n_bits
            else np.zeros(0, bool)
        )

    def leaves(self, bins: np.ndarray, bin_counts: np.ndarray) -> np.ndarray:
        """Return the leaf index of each row."""
        router = TreeRouter([self], bin_counts)
        return router.leaf_of_path[0].take(next(router.paths(bins)))


class Histograms:
    """Accumulate row counts and gradient sums per leaf and feature bin for each of ``trees``, across blocks of rows.

    Small trees and low-cardinality features share joint histograms, which are marginalised once at the end. A larger
    expected ``n_rows`` allows larger joint histograms. With ``signs``, gradients are integers, so their sums are exact
    regardless of order. The dominant cell can then be skipped and recovered by subtracting the others from the total.
    """

    def __init__(
        self,
        trees: Sequence[Tree],
        bin_counts: np.ndarray,
        signs: bool,
        n_rows: int = 0,
    ):
        self._widths = bin_counts
        self._signs = signs
        self._n_sums = min(n_rows // _ROWS_PER_SUM, _MAX_TABLE_SUMS)
        self._trees = [
            [trees[i] for i in group]
            for group in _group_by_size_product(
                [t.n_leaves for t in trees], _MAX_GROUP_CELLS
            )
        ]
        self._shapes = [[tree.n_leaves for tree in group] for group in self._trees]
        n_cells = [math.prod(shape) for shape in self._shapes]
        self._tables = [
            _JointHistograms(n, bin_counts, self._n_sums // max(n_cells), signs)
            for n in n_cells
        ]
        self._skipped: list[int | None] = []
        self._whole: _JointHistograms | None = None

    def count(
        self,
        leaf_indices: Mapping[Tree, np.ndarray],
        bins: np.ndarray,
        residuals: np.ndarray,
    ) -> None:
        """Add a block of rows to the histograms, given their ``leaf_indices`` in every tree."""
        if self._signs:
            weights = np.add(
                (residuals > 0).view(np.int8) - (residuals < 0).view(np.int8),
                _ROW_WEIGHT,
                dtype=np.int64,
            )
        else:
            weights = residuals + 1j
        cells_by_group = [
            _mixed_radix_index(
                [leaf_indices[tree].astype(hist.index) for tree in group], shape
            )
            for group, shape, hist in zip(self._trees, self._shapes, self._tables)
        ]
        if not self._skipped:
            self._skipped = [
                _find_dominant_cell(cells) if self._signs else None
                for cells in cells_by_group
            ]
            if None not in self._skipped:
                self._whole = _JointHistograms(
                    1, self._widths, self._n_sums, self._signs
                )
        if self._whole:
            self._whole.count(None, self._whole.joint_bins(bins), weights)
        joint_bins = self._tables[0].joint_bins(bins)
        for hist, cells, skipped_cell in zip(
            self._tables, cells_by_group, self._skipped
        ):
            if skipped_cell is None:
                hist.count(cells, joint_bins, weights)
            elif len(row_indices := np.flatnonzero(cells != skipped_cell)):
                hist.count(
                    *(
                        array.take(row_indices, axis=-1, mode="wrap")
                        for array in (cells, joint_bins, weights)
                    )
                )

    def totals(self) -> np.ndarray:
        """Return the row counts and gradient sums as a ``[2, leaf, bin]`` array."""
        if not self._signs:
            return np.stack(
                [
                    np.concatenate(self._per_group(component))
                    for component in (np.imag, np.real)
                ]
            )
        packed_sums = np.concatenate(self._completed(self._per_group(np.real)))
        row_counts = (packed_sums + _ROW_WEIGHT // 2) // _ROW_WEIGHT
        return np.stack([row_counts, packed_sums - row_counts * _ROW_WEIGHT])

    def _per_group(
        self, component: Callable[[np.ndarray], np.ndarray]
    ) -> list[np.ndarray]:
        return [
            hist.told_apart(shape, component)
            for hist, shape in zip(self._tables, self._shapes)
        ]

    def _completed(self, per_group: list[np.ndarray]) -> list[np.ndarray]:
        """Recover the skipped rows by histogram subtraction and add them in place to their leaf in each tree."""
        per_tree = [
            np.split(sums, np.cumsum(shape[:-1], dtype=int))
            for sums, shape in zip(per_group, self._shapes)
        ]
        full_totals = (
            sums[0].sum(axis=0)
            for sums, skipped in zip(per_tree, self._skipped)
            if skipped is None
        )
        total = (
            self._whole.told_apart([1], np.real)[0]
            if self._whole
            else next(full_totals, None)
        )
        for group_sums, shape, skipped in zip(per_tree, self._shapes, self._skipped):
            if skipped is not None:
                for sums, leaf in zip(group_sums, np.unravel_index(skipped, shape)):
                    sums[leaf] += total - sums.sum(axis=0)
        return per_group


class _JointHistograms:
    """Weight sums indexed by cell (a combination of leaves) and joint bin, with one table per feature group."""

    def __init__(
        self, n_cells: int, bin_counts: np.ndarray, n_joint_bins: int, signs: bool
    ):
        self._widths = bin_counts
        feature_order = np.argsort(bin_counts, kind="stable")
        groups = _group_by_size_product(
            bin_counts[feature_order].tolist(), max(n_joint_bins, _JOINT_BINS)
        )
        self._features = [feature_order[group] for group in groups]
        sizes = [int(bin_counts[features].prod()) for features in self._features]
        self._sums = [
            np.zeros((n_cells, size), np.int64 if signs else np.complex128)
            for size in sizes
        ]
        self._joint = np.min_scalar_type(max(sizes))
        self.index = np.min_scalar_type(n_cells * max(sizes))

    def joint_bins(self, bins: np.ndarray) -> np.ndarray:
        """Return the joint bin indices as a ``[feature group, row]`` matrix."""
        joint_bins = np.empty((len(self._features), bins.shape[1]), self._joint)
        for group_bins, (first, *others) in zip(joint_bins, self._features):
            group_bins[:] = bins[first]
            for feature in others:
                group_bins *= int(self._widths[feature])
                group_bins += bins[feature].astype(self._joint, copy=False)
        return joint_bins

    def count(
        self, cells: np.ndarray | None, joint_bins: np.ndarray, weights: np.ndarray
    ) -> None:
        for sums, group_bins in zip(self._sums, joint_bins):
            flat_indices = (
                group_bins if cells is None else cells * sums.shape[1] + group_bins
            )
            np.add.at(sums.ravel(), flat_indices.astype(np.intp), weights)

    def told_apart(
        self, shape: Sequence[int], component: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Marginalise one ``component`` of the sums to ``[leaf, bin]``; ``shape`` holds each tree's leaf count."""
        per_feature = {}
        for features, sums in zip(self._features, self._sums):
            per_leaf = np.concatenate(
                _marginal_sums(
                    np.ascontiguousarray(component(sums)).reshape(*shape, -1)
                )
            )
            per_feature.update(
                zip(
                    features,
                    _marginal_sums(per_leaf.T.reshape(*self._widths[features], -1)),
                )
            )
        return np.concatenate(
            [per_feature[feature].T for feature in range(len(self._widths))], axis=1
        )


def _find_dominant_cell(cells: np.ndarray) -> int | None:
    """Return the most frequent cell, or ``None`` if it has too few rows to be worth skipping."""
    n_rows = np.bincount(cells, minlength=1)
    return (
        int(n_rows.argmax()) if n_rows.max() > _MIN_SKIPPED_SHARE * len(cells) else None
    )


def _group_by_size_product(sizes: Sequence[int], limit: int) -> list[list[int]]:
    """Group consecutive indices whose ``sizes`` multiply to at most ``limit``; oversized items get their own group."""
    groups: list[list[int]] = []
    for index, size in enumerate(sizes):
        if (
            not groups
            or math.prod(sizes[member] for member in groups[-1]) * size > limit
        ):
            groups.append([])
        groups[-1].append(index)
    return groups


def _mixed_radix_index(
    digits: Sequence[np.ndarray], radices: Sequence[int]
) -> np.ndarray:
    index = digits[0]
    for digit, radix in zip(digits[1:], radices[1:]):
        index = index * radix + digit
    return index


def _marginal_sums(joint_sums: np.ndarray) -> list[np.ndarray]:
    """Return the marginal sums for each leading axis, preserving the last axis."""
    axes = range(joint_sums.ndim - 1)
    return [
        np.einsum(joint_sums, [*axes, len(axes)], [axis, len(axes)]) for axis in axes
    ]


def grow_tree_level(
    tree: Tree,
    histogram: np.ndarray,
    bin_counts: np.ndarray,
    n_ordered: int,
    max_leaves: int,
    min_leaf_rows: int,
) -> Tree:
    """Grow ``tree`` by one level, splitting leaves in descending order of gain until ``max_leaves`` is reached.

    The first ``n_ordered`` features are split between adjacent bins, with missing values sent to the better side.
    The remaining features are nominal, so their bins are sorted by mean gradient before splitting.
    """
    offsets = np.cumsum(bin_counts) - bin_counts
    bin_to_feature = np.repeat(np.arange(len(bin_counts)), bin_counts)
    nominal = slice(bin_counts[:n_ordered].sum(), None)
    sums = histogram.astype(np.float64)
    mean_grad = sums[1, :, nominal] / (sums[0, :, nominal] + _LEVEL_SMOOTHING)
    bin_order = nominal.start + np.lexsort(
        (mean_grad, np.broadcast_to(bin_to_feature[nominal], mean_grad.shape))
    )
    sums[:, :, nominal] = np.take_along_axis(sums, bin_order[None], axis=2)

    # Each feature's bins sum to the leaf total, so a single cumulative sum covers all features. Every split is then
    # evaluated a second time with its feature's first bin sent to the right.
    total = sums[:, :, : bin_counts[0]].sum(axis=2, keepdims=True)
    first_bins = sums[:, :, offsets]
    sums[:, :, offsets[1:]] -= total
    left = sums.cumsum(axis=2, out=sums)
    scores = [
        _split_gains(side, total, min_leaf_rows)
        for side in (left, left - first_bins.repeat(bin_counts, axis=2))
    ]
    split_bins = np.array([score.argmax(axis=1) for score in scores])
    best_scores = np.array(
        [
            score[np.arange(tree.n_leaves), split_bin]
            for score, split_bin in zip(scores, split_bins)
        ]
    )
    gains = best_scores.max(axis=0)
    first_bin_right = best_scores.argmax(axis=0)

    split_leaves = [
        leaf
        for leaf in np.argsort(-gains, kind="stable").tolist()
        if gains[leaf] > 1e-9
    ]
    split_leaves = split_leaves[: max_leaves - tree.n_leaves]
    features = []
    masks = [tree.moving_bins(bin_counts)]
    for leaf in split_leaves:
        split_bin = split_bins[first_bin_right[leaf], leaf]
        feature = int(bin_to_feature[split_bin])
        positions = np.arange(offsets[feature], offsets[feature] + bin_counts[feature])
        mask = positions > split_bin
        mask[0] = first_bin_right[leaf]
        features.append(feature)
        masks.append(
            mask
            if feature < n_ordered
            else mask[bin_order[leaf, positions - nominal.start].argsort()]
        )
    packed_masks = np.packbits(np.concatenate(masks))
    return Tree(
        (*tree.parents, *split_leaves),
        (*tree.features, *features),
        packed_masks,
        tree.depth + 1,
    )


def _split_gains(left: np.ndarray, total: np.ndarray, min_leaf_rows: int) -> np.ndarray:
    """Return each split's reduction in the gradient's squared deviations, or 0 if either child would be too small."""
    count_product = left[0] * (total[0] - left[0])
    centred_sum = left[1] - left[0] * (total[1] / total[0])
    centred_sum *= (left[0] >= min_leaf_rows) & (left[0] <= total[0] - min_leaf_rows)
    return (
        centred_sum
        * centred_sum
        * total[0]
        / np.maximum(count_product, 1, out=count_product)
    )
