"""Vectorised tree traversal using bitmaps with one bit per row and node.

Trees are laid out as complete binary trees, so the cuts (node splits) of a whole level, across several trees, are
evaluated in one step. A row's ``path`` is its sequence of branch decisions, read as a binary number.
"""

from collections.abc import Iterator, Sequence
from typing import TYPE_CHECKING

import numpy as np

if TYPE_CHECKING:
    from doortime.models.trees import Tree

# A cut is built from threshold tests (bin >= b) shared by all trees. If it needs more than this, it uses a lookup table.
_MAX_TESTS_PER_CUT = 32
# The number of (row, tree) pairs routed per batch, chosen so that their bitmaps fit in the CPU cache.
_PATH_BATCH_SIZE = 2**16


class TreeRouter:
    """Routes any number of ``[feature, row]`` bin matrices through the same ``trees``."""

    def __init__(self, trees: Sequence["Tree"], widths: np.ndarray):
        self.trees = trees
        layouts = [_layout(tree.parents) for tree in trees]
        self.leaf_of_path = [leaves for _, leaves in layouts]
        node_of_cut = np.array(
            [node for nodes, _ in layouts for node in nodes], np.intp
        )
        tree_of_cut = np.repeat(
            np.arange(len(trees)), [len(tree.parents) for tree in trees]
        )
        features = np.array(
            [feature for tree in trees for feature in tree.features], np.intp
        )
        bin_mask = np.concatenate(
            [np.zeros(0, bool), *(tree.moving_bins(widths) for tree in trees)]
        )
        ends = widths[features].cumsum()
        starts = ends - widths[features]

        # A row branches to the new leaf if it passes an odd number of the thresholds at which the cut's bin mask flips.
        is_flip = np.diff(bin_mask, prepend=False)
        is_flip[starts] = bin_mask[starts]
        flips = np.flatnonzero(is_flip)
        cuts = np.searchsorted(ends, flips, side="right")
        n_tests = np.bincount(cuts, minlength=len(features))
        is_lookup = n_tests > _MAX_TESTS_PER_CUT
        flips, cuts, lookups = (
            flips[~is_lookup[cuts]],
            cuts[~is_lookup[cuts]],
            np.flatnonzero(is_lookup),
        )
        test_keys, tests = np.unique(
            features[cuts] * widths.max() + flips - starts[cuts], return_inverse=True
        )
        test_features, thresholds = np.divmod(test_keys, widths.max())
        self._thresholds = [
            (feature, thresholds[test_features == feature])
            for feature in np.unique(test_features)
        ]
        self._listed = [
            (features[cut], bin_mask[starts[cut] : ends[cut]]) for cut in lookups
        ]
        order = np.argsort(
            -np.append(n_tests[cuts], np.ones_like(lookups)), kind="stable"
        )
        self._ranks = np.append(
            np.arange(len(cuts)) - np.searchsorted(cuts, cuts), np.zeros_like(lookups)
        )[order]
        self._tests = np.append(tests, len(test_keys) + np.arange(len(lookups)))[order]
        self._nodes, self._owners = (
            by_cut[np.append(cuts, lookups)[order]]
            for by_cut in (node_of_cut, tree_of_cut)
        )
        self._cuts: dict[range, tuple[np.ndarray, list[np.ndarray]]] = {}

    def paths(self, bins: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the path of every row, one array per tree."""
        n_rows = bins.shape[1]
        test_bits = self._passed(bins)
        group_size = max(1, _PATH_BATCH_SIZE >> max(n_rows - 1, 1).bit_length())
        for start in range(0, len(self.trees), group_size):
            group = range(start, min(start + group_size, len(self.trees)))
            n_paths = max(len(self.leaf_of_path[tree]) for tree in group)
            nodes, (first_tests, *remaining_tests) = self._cuts_of(group)
            parity = test_bits.take(first_tests, axis=0)
            for tests in remaining_tests:
                parity[: len(tests)] ^= test_bits.take(tests, axis=0)
            branch_bits = np.zeros((n_paths * len(group), test_bits.shape[1]), np.uint8)
            branch_bits[nodes] = parity
            # After a level is processed, its entries and all earlier ones hold the bitmap of the rows on each path.
            path_bits = branch_bits.reshape(n_paths, len(group), test_bits.shape[1])
            path_bits[0] = 255
            paths = np.zeros((len(group), n_rows), np.min_scalar_type(n_paths - 1))
            for n_nodes in (2**level for level in range(n_paths.bit_length() - 1)):
                taken = path_bits[n_nodes : 2 * n_nodes]
                taken &= path_bits[:n_nodes]
                if 2 * n_nodes < n_paths:
                    path_bits[:n_nodes] ^= taken
                paths += np.unpackbits(
                    np.bitwise_or.reduce(taken), axis=1, count=n_rows
                ) * paths.dtype.type(n_nodes)
            yield from paths.astype(np.intp)

    def apply(
        self, bins: np.ndarray, residuals: np.ndarray
    ) -> tuple[np.ndarray, dict["Tree", np.ndarray]]:
        """Return ``residuals`` minus the predictions of the trees with values, and each row's leaf in the others."""
        residuals, leaves = residuals.copy(), {}
        for tree, leaf_of_path, path in zip(
            self.trees, self.leaf_of_path, self.paths(bins)
        ):
            if tree.values is None:
                leaves[tree] = leaf_of_path.take(path, mode="wrap")
            else:
                residuals -= tree.values.take(leaf_of_path).take(path, mode="wrap")
        return residuals, leaves

    def _passed(self, bins: np.ndarray) -> np.ndarray:
        """Return one bitmap per test, marking the rows that pass it."""
        batch_size = max(1, 8 * _PATH_BATCH_SIZE // max(bins.shape[1], 1))
        bitmaps = [np.zeros((0, (bins.shape[1] + 7) // 8), np.uint8)]
        for feature, thresholds in self._thresholds:
            min_bins = thresholds.astype(bins.dtype)[:, None]
            for start in range(0, len(min_bins), batch_size):
                bitmaps.append(
                    np.packbits(
                        bins[feature] >= min_bins[start : start + batch_size], axis=1
                    )
                )
        bitmaps += [
            np.packbits(bin_mask.take(bins[feature]))[None]
            for feature, bin_mask in self._listed
        ]
        return np.concatenate(bitmaps)

    def _cuts_of(self, group: range) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the split nodes of a ``group`` of trees by descending test count, and their tests grouped by rank."""
        if group not in self._cuts:
            indices = np.flatnonzero(
                (self._owners >= group.start) & (self._owners < group.stop)
            )
            nodes = (
                self._nodes[indices] * len(group) + self._owners[indices] - group.start
            )
            ranks = self._ranks[indices]
            tests = self._tests[indices]
            self._cuts[group] = nodes[ranks == 0], [
                tests[ranks == rank] for rank in range(ranks.max(initial=0) + 1)
            ]
        return self._cuts[group]


def _layout(parents: Sequence[int]) -> tuple[list[int], np.ndarray]:
    """Return each cut's node and each path's leaf. In the level of ``n`` nodes, path ``p`` visits node ``n + p``."""
    nodes, paths, level_sizes = [], [0], [1]
    for parent in parents:
        nodes.append(level_sizes[parent] + paths[parent])
        paths.append(nodes[-1])
        level_sizes[parent] *= 2
        level_sizes.append(level_sizes[parent])
    leaf_of_path = np.zeros(max(level_sizes), np.intp)
    leaf_of_path[paths] = np.arange(len(paths))
    return nodes, leaf_of_path
